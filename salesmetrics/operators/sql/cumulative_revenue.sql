WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
    FROM cur GROUP BY 1
)
SELECT order_month, revenue, CAST(sum(revenue) OVER (ORDER BY order_month) AS DECIMAL(20,2)) AS cumulative_revenue FROM m
