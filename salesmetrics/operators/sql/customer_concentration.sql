WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
b AS (
    SELECT customer_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rn, count(*) OVER () AS n FROM b),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_pct)
SELECT CAST(p.top_pct AS INTEGER) AS top_pct,
       CAST(ceil((SELECT count(*) FROM b) * p.top_pct / 100.0) AS BIGINT) AS top_customers,
       CASE WHEN (SELECT sum(revenue) FROM b) <> 0 THEN
           CAST(coalesce((SELECT sum(revenue) FROM r WHERE rn <= ceil(r.n * p.top_pct / 100.0)), 0) AS DOUBLE)
           / CAST((SELECT sum(revenue) FROM b) AS DOUBLE) END AS revenue_share
FROM p
