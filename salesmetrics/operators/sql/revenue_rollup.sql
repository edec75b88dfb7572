WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
j AS (
    SELECT c.invoice_id, c.revenue, p.category, cu.country
    FROM cur c JOIN products p ON c.product_id = p.product_id
    JOIN customers cu ON c.customer_id = cu.customer_id
)
SELECT 'category_country' AS level, category, country, count(DISTINCT invoice_id) AS num_orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue FROM j GROUP BY category, country
UNION ALL
SELECT 'category', category, NULL, count(DISTINCT invoice_id), CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2))
FROM j GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT invoice_id), CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) FROM j
