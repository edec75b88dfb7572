WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT invoice_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS invoice_revenue, min(order_date) AS first_order_date
FROM cur GROUP BY invoice_id
