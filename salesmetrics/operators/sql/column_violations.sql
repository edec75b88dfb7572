WITH raw AS (
    SELECT * FROM raw_invoice_rows
    QUALIFY row_number() OVER (PARTITION BY source_file, line_number ORDER BY source_file) = 1
),
v(table_name, column_name, rule, violations) AS (
    SELECT 'customers', 'customer_name', 'missing', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'customer_name', 'too_long', count(*) FILTER (WHERE length(customer_name) > 100) FROM customers
    UNION ALL SELECT 'customers', 'country', 'missing', count(*) FILTER (WHERE country IS NULL) FROM customers
    UNION ALL SELECT 'customers', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 50) FROM customers
    UNION ALL SELECT 'customers', 'signup_date', 'missing', count(*) FILTER (WHERE signup_date IS NULL) FROM customers
    UNION ALL SELECT 'products', 'product_name', 'missing', count(*) FILTER (WHERE product_name IS NULL) FROM products
    UNION ALL SELECT 'products', 'product_name', 'too_long', count(*) FILTER (WHERE length(product_name) > 150) FROM products
    UNION ALL SELECT 'products', 'category', 'missing', count(*) FILTER (WHERE category IS NULL) FROM products
    UNION ALL SELECT 'products', 'category', 'too_long', count(*) FILTER (WHERE length(category) > 50) FROM products
    UNION ALL SELECT 'products', 'unit_price', 'missing', count(*) FILTER (WHERE unit_price IS NULL) FROM products
    UNION ALL SELECT 'raw_invoice_rows', 'invoice_id', 'missing', count(*) FILTER (WHERE (regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'invoice_id', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'customer_id', 'missing', count(*) FILTER (WHERE (regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'customer_id', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'product_id', 'missing', count(*) FILTER (WHERE (regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'product_id', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'quantity', 'missing', count(*) FILTER (WHERE (regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'quantity', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'unit_price', 'missing', count(*) FILTER (WHERE (regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'unit_price', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'order_date', 'missing', count(*) FILTER (WHERE (regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'order_date', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL)) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'revenue', 'missing', count(*) FILTER (WHERE (regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') = '')) FROM raw
    UNION ALL SELECT 'raw_invoice_rows', 'revenue', 'type', count(*) FILTER (WHERE (NOT (regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') = '') AND (CASE WHEN regexp_matches(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL)) FROM raw
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
