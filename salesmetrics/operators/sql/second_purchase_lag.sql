WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
d AS (SELECT DISTINCT customer_id, order_date FROM cur WHERE customer_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS k FROM d),
b AS (
    SELECT customer_id, min(order_date) AS first_day, max(order_date) FILTER (WHERE k = 2) AS second_day
    FROM n WHERE k <= 2 GROUP BY customer_id
)
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS buyers, count(second_day) AS repeat_buyers,
       CAST(median(date_diff('day', first_day, second_day)) AS DOUBLE) AS median_days_to_second
FROM b GROUP BY 1
