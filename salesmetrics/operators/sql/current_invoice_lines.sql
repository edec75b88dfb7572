WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT invoice_id, line_no, customer_id, product_id, quantity, unit_price, order_date, revenue, ingested_at, batch_id FROM cur
