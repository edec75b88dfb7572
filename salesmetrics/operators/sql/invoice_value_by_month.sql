WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
m AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT invoice_id) AS invoices,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
    FROM cur GROUP BY 1
)
SELECT order_month, invoices, revenue, CASE WHEN invoices > 0 THEN CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + invoices) // (2 * invoices)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_invoice_value,
       lines / invoices AS avg_lines_per_invoice FROM m
