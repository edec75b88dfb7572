WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM cur
)
SELECT day,
       count(DISTINCT customer_id) FILTER (order_date > day - 7),
       count(DISTINCT customer_id) FILTER (order_date > day - 30),
       count(DISTINCT customer_id),
       count(DISTINCT invoice_id) FILTER (order_date > day - 7),
       count(DISTINCT invoice_id) FILTER (order_date > day - 30),
       count(DISTINCT invoice_id)
FROM days LEFT JOIN cur ON order_date > day - 90 AND order_date <= day
GROUP BY day
