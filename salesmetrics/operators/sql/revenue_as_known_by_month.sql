WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at AT TIME ZONE 'UTC')),
                                  date_trunc('month', max(ingested_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS month
    FROM invoice_lines
),
known AS (
    SELECT month, order_date, revenue
    FROM months JOIN invoice_lines ON ingested_at AT TIME ZONE 'UTC' < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
totals AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, month, count(*) AS lines,
           coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM known GROUP BY ALL
)
SELECT t.order_month, strftime(t.month, '%Y-%m') AS known_month, t.lines, t.revenue, t.revenue - p.revenue AS change
FROM totals t LEFT JOIN totals p ON p.order_month = t.order_month AND p.month = t.month - INTERVAL 1 MONTH
