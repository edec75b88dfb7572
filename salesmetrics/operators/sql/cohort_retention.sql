WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
bm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM cur WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM bm GROUP BY customer_id),
a AS (
    SELECT f.cohort, CAST(date_diff('month', f.cohort, bm.m) AS INTEGER) AS month_offset, count(*) AS active_customers
    FROM bm JOIN f USING (customer_id) GROUP BY 1, 2
),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.month_offset, sz.cohort_size, a.active_customers,
       a.active_customers / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort)
