WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT order_date, product_id, country, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
FROM cur LEFT JOIN customers USING (customer_id)
GROUP BY order_date, product_id, country
