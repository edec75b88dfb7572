WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT cu.country, count(DISTINCT c.customer_id) AS num_customers,
       CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS total_revenue
FROM cur c JOIN customers cu ON c.customer_id = cu.customer_id GROUP BY cu.country
