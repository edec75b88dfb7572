WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT c.invoice_id, c.line_no, c.product_id, c.quantity, p.unit_price AS list_price,
       CAST(c.quantity * p.unit_price AS DECIMAL(21,2)) AS derived_revenue
FROM cur c JOIN products p ON c.product_id = p.product_id
