WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
v AS (SELECT invoice_id, line_no, count(DISTINCT ingested_at) AS n FROM invoice_lines GROUP BY 1, 2),
checks AS (
    SELECT 'rows' AS "check", (SELECT count(*) FROM invoice_lines) AS count
    UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM invoice_lines) - (SELECT sum(n) FROM v)
    UNION ALL SELECT 'corrected_lines', (SELECT count(*) FROM v WHERE n > 1)
    UNION ALL SELECT 'null_customer', (SELECT count(*) FROM cur WHERE customer_id IS NULL)
    UNION ALL SELECT 'unknown_customer', (SELECT count(*) FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
    UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM cur WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
    UNION ALL SELECT 'null_unit_price', (SELECT count(*) FROM cur WHERE unit_price IS NULL)
    UNION ALL SELECT 'null_revenue', (SELECT count(*) FROM cur WHERE revenue IS NULL)
    UNION ALL SELECT 'revenue_mismatch', (SELECT count(*) FROM cur WHERE unit_price IS NOT NULL AND revenue IS NOT NULL AND revenue <> quantity * unit_price)
    UNION ALL SELECT 'returns', (SELECT count(*) FROM cur WHERE quantity < 0)
    UNION ALL SELECT 'late_lines', (SELECT count(*) FROM cur c WHERE (epoch_us(c.ingested_at) > (CAST(c.order_date AS DATE) - DATE '1970-01-01') * 86400000000 + 72 * 3600000000))
)
SELECT "check", CAST(coalesce(count, 0) AS BIGINT) AS count FROM checks
