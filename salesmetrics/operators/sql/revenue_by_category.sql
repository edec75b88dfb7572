WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT p.category, count(DISTINCT c.invoice_id) AS num_orders,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN count(c.revenue) > 0 THEN CAST(CAST(sign(CAST(sum(c.revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(c.revenue) * 100 AS HUGEINT)) + count(c.revenue)) // (2 * count(c.revenue))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_order_value
FROM cur c JOIN products p ON c.product_id = p.product_id GROUP BY p.category
