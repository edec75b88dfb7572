WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
totals AS (
    SELECT p.category, p.product_id, p.product_name,
           CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS total_revenue
    FROM cur c JOIN products p ON c.product_id = p.product_id
    GROUP BY p.category, p.product_id, p.product_name
)
SELECT category, rank, product_id, product_name, total_revenue FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank
    FROM totals) WHERE rank <= 10
