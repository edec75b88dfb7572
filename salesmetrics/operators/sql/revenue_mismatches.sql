WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT invoice_id, line_no, quantity, unit_price, revenue,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS expected_revenue,
       CAST(revenue - CAST(quantity * unit_price AS DECIMAL(21,2)) AS DECIMAL(22,2)) AS difference
FROM cur WHERE unit_price IS NOT NULL AND revenue IS NOT NULL AND revenue <> quantity * unit_price
