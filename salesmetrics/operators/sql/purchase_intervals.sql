WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
d AS (SELECT DISTINCT customer_id, order_date FROM cur WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM d)
SELECT customer_id, count(*) AS purchase_days,
       CAST(date_diff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
