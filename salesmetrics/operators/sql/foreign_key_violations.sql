WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT c.invoice_id, c.line_no, c.customer_id, c.product_id,
       (c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS missing_customer,
       (c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS missing_product
FROM cur c
WHERE (c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
   OR c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
