WITH raw AS (
    SELECT * FROM raw_invoice_rows
    QUALIFY row_number() OVER (PARTITION BY source_file, line_number ORDER BY source_file) = 1
)
SELECT source_file, line_number, CASE WHEN regexp_matches(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS invoice_id, CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS customer_id, CASE WHEN regexp_matches(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS product_id, CASE WHEN regexp_matches(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END AS quantity, CASE WHEN regexp_matches(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END AS unit_price, CASE WHEN regexp_matches(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS order_date, CASE WHEN regexp_matches(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END AS revenue
FROM raw WHERE (CASE WHEN regexp_matches(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(invoice_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END IS NOT NULL OR (regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') IS NULL OR regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') = '')) AND (CASE WHEN regexp_matches(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(product_id, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]+$') THEN try_cast(regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(order_date, '^[ \t]+|[ \t]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g'), '^-?[0-9]{1,8}(\.[0-9]{1,2})?$') THEN CAST(regexp_replace(revenue, '^[ \t]+|[ \t]+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL
