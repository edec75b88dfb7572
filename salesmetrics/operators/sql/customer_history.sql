WITH ev AS (
    SELECT * FROM customer_updates
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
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
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY base DESC, changed_at, change_id) AS INTEGER) AS version,
       customer_name, country, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended WHERE starts
