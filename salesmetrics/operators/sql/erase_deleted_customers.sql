WITH gone AS (
    SELECT customer_id FROM (
        SELECT * FROM customer_updates WHERE op IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
    WHERE op = 'delete'
)
SELECT 'customers' AS table_name, count(*) FILTER (customer_id IN (FROM gone)) AS rows_changed,
       count(*) FILTER (customer_id NOT IN (FROM gone)) AS rows_left
FROM customers
UNION ALL
SELECT 'invoice_lines', count(*) FILTER (customer_id IN (FROM gone)), count(*) FROM invoice_lines
UNION ALL
SELECT 'raw_invoice_rows',
       count(*) FILTER (TRY_CAST(CASE WHEN regexp_full_match(trim(customer_id, E' \t'), '-?[0-9]+')
                                      THEN trim(customer_id, E' \t') END AS BIGINT) IN (FROM gone)), count(*)
FROM raw_invoice_rows
UNION ALL
SELECT 'customer_updates',
       count(*) FILTER (customer_id IN (FROM gone) AND coalesce(customer_name, country) IS NOT NULL), count(*)
FROM customer_updates
