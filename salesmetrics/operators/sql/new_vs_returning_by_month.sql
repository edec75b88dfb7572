WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
bm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM cur WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first FROM bm GROUP BY customer_id)
SELECT strftime(bm.m, '%Y-%m') AS order_month,
       count(*) FILTER (WHERE bm.m = f.first) AS new_customers,
       count(*) FILTER (WHERE bm.m > f.first) AS returning_customers
FROM bm JOIN f USING (customer_id) GROUP BY 1
