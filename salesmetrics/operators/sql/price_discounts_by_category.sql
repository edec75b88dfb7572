WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT p.category, count(*) AS discounted_lines,
       CAST(sum((p.unit_price - c.unit_price) * c.quantity) AS DECIMAL(21,2)) AS discount_value,
       avg(CAST(p.unit_price - c.unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE) * 100) AS avg_discount_pct
FROM cur c JOIN products p ON c.product_id = p.product_id
WHERE c.quantity > 0 AND c.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND c.unit_price < p.unit_price
GROUP BY p.category
