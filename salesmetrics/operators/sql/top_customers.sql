WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT cu.customer_id, cu.customer_name, cu.country, count(DISTINCT c.invoice_id) AS total_orders,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS lifetime_value
FROM cur c JOIN customers cu ON c.customer_id = cu.customer_id
GROUP BY cu.customer_id, cu.customer_name, cu.country
ORDER BY lifetime_value DESC, cu.customer_id LIMIT 10
