WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT p.product_id, p.product_name, p.category, CAST(sum(c.quantity) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS total_revenue
FROM cur c JOIN products p ON c.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category
ORDER BY total_revenue DESC, p.product_id LIMIT 10
