WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT strftime(c.order_date, '%Y-%m') AS order_month, cu.country, count(DISTINCT c.invoice_id) AS num_orders,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM cur c JOIN customers cu ON c.customer_id = cu.customer_id GROUP BY 1, 2
