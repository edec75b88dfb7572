WITH ev AS (
    SELECT DISTINCT ON (change_id) * FROM customer_updates WHERE op IN ('insert', 'update', 'delete')
),
timeline AS (
    SELECT customer_id, customer_name, country, CAST(NULL AS TIMESTAMPTZ) AS changed_at,
           CAST(NULL AS BIGINT) AS change_id, TRUE AS starts, 1 AS base
    FROM customers
    UNION ALL
    SELECT customer_id, customer_name, country, changed_at, change_id, op IN ('insert', 'update'), 0 FROM ev
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY base DESC, changed_at, change_id) AS valid_to
    FROM timeline
),
versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY base DESC, changed_at, change_id) AS INTEGER) AS version
    FROM ended WHERE starts
),
cur AS (
    SELECT *, (order_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS day_end FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT c.invoice_id, c.line_no, c.customer_id, c.product_id, c.order_date, c.quantity, c.revenue,
       v.version AS customer_version, v.customer_name, v.country
FROM cur c LEFT JOIN versions v
  ON v.customer_id = c.customer_id AND (v.changed_at IS NULL OR v.changed_at < c.day_end)
 AND (v.valid_to IS NULL OR v.valid_to >= c.day_end)
