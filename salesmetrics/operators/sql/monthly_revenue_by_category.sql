WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT strftime(c.order_date, '%Y-%m') AS order_month, p.category, count(DISTINCT c.invoice_id) AS num_orders,
       CAST(sum(c.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM cur c JOIN products p ON c.product_id = p.product_id GROUP BY 1, 2
