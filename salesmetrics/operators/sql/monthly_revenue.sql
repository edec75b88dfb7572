WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT invoice_id) AS num_orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS monthly_revenue
FROM cur GROUP BY 1
