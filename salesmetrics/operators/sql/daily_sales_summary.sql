WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT order_date, count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE quantity < 0) AS return_lines
FROM cur GROUP BY order_date
