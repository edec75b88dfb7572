WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT date_trunc('month', order_date) AS m, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
    FROM cur GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS order_month, a.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END AS mom_pct,
       y.revenue AS last_year_revenue,
       CASE WHEN y.revenue <> 0 THEN CAST(a.revenue - y.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) * 100 END AS yoy_pct
FROM m a
LEFT JOIN m p ON p.m = a.m - INTERVAL 1 MONTH
LEFT JOIN m y ON y.m = a.m - INTERVAL 12 MONTH
