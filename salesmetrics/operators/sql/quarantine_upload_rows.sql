WITH raw AS (
    SELECT * FROM raw_invoice_rows
    QUALIFY row_number() OVER (PARTITION BY source_file, line_number ORDER BY source_file) = 1
),
r AS (
    SELECT *, CASE WHEN (regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'invoice_id:missing'
             WHEN (NOT (regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL) THEN 'invoice_id:type'
             WHEN (NOT (regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL) THEN 'customer_id:type'
             WHEN (regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'product_id:missing'
             WHEN (NOT (regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL) THEN 'product_id:type'
             WHEN (regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'quantity:missing'
             WHEN (NOT (regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END) IS NULL) THEN 'quantity:type'
             WHEN (regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'unit_price:missing'
             WHEN (NOT (regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL) THEN 'unit_price:type'
             WHEN (regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'order_date:missing'
             WHEN (NOT (regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL) THEN 'order_date:type'
             WHEN (regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') = '') THEN 'revenue:missing'
             WHEN (NOT (regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL) THEN 'revenue:type'
             WHEN (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
             WHEN (CASE WHEN regexp_matches(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
             WHEN (CASE WHEN regexp_matches(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IN (SELECT invoice_id FROM invoice_lines) THEN 'invoice_exists' END AS reason FROM raw
)
SELECT source_file, line_number, reason, invoice_id, customer_id, product_id, quantity, unit_price, order_date, revenue
FROM r WHERE reason IS NOT NULL
