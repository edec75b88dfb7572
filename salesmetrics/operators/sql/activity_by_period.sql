WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT unit AS period, CAST(date_trunc(unit, order_date) AS DATE) AS first_day,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT invoice_id) AS orders
FROM cur, (VALUES ('month'), ('quarter'), ('year')) units(unit)
GROUP BY 1, 2
