WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT strftime(c.order_date, '%Y-%m') AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE (epoch_us(c.ingested_at) > (CAST(c.order_date AS DATE) - DATE '1970-01-01') * 86400000000 + 72 * 3600000000)) AS late_lines,
       CAST(coalesce(sum(c.revenue) FILTER (WHERE (epoch_us(c.ingested_at) > (CAST(c.order_date AS DATE) - DATE '1970-01-01') * 86400000000 + 72 * 3600000000)), 0) AS DECIMAL(20,2)) AS late_revenue,
       CAST(max(floor((epoch_us(c.ingested_at) - (CAST(c.order_date AS DATE) - DATE '1970-01-01') * 86400000000) / 3600000000)) AS BIGINT) AS max_delay_hours
FROM cur c GROUP BY 1
