WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
stats AS (
    SELECT customer_id, max(order_date) AS last_order_date,
           count(DISTINCT invoice_id) AS frequency,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS monetary
    FROM cur GROUP BY customer_id
),
metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM cur) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
           frequency, monetary
    FROM stats WHERE customer_id IS NOT NULL
),
scores AS (
    SELECT *,
           CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM metrics
),
segments AS (
    SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
                WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
                WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
                ELSE 'Churn Risk' END AS customer_segment
    FROM scores
),
seg AS (
    SELECT customer_segment AS segment, count(*) AS cnt,
           round_even(count(*) / (SELECT count(*) FROM segments) * 100 * 10, 0) / 10 AS pct,
           CASE customer_segment WHEN 'Champion' THEN 1 WHEN 'Loyal' THEN 2 WHEN 'At Risk' THEN 3 ELSE 4 END AS seg_order
    FROM segments GROUP BY customer_segment
),
prod AS (
    SELECT p.product_id, p.product_name, p.category, CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS revenue
    FROM cur c JOIN products p ON c.product_id = p.product_id GROUP BY p.product_id, p.product_name, p.category
),
monthly AS (
    SELECT strftime(order_date, '%Y-%m') AS label, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS value
    FROM cur GROUP BY 1
),
bycat AS (
    SELECT p.category AS label, CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS value
    FROM cur c JOIN products p ON c.product_id = p.product_id GROUP BY p.category
),
bycountry AS (
    SELECT cu.country AS label, CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(20,2)) AS value
    FROM cur c JOIN customers cu ON c.customer_id = cu.customer_id GROUP BY cu.country
)
SELECT 'top_products' AS chart, CAST(position AS INTEGER) AS position, label, value FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS position, product_name AS label, revenue AS value
    FROM prod) WHERE position <= 10
UNION ALL
SELECT 'monthly_revenue', CAST(row_number() OVER (ORDER BY label) AS INTEGER), label, value FROM monthly
UNION ALL
SELECT 'revenue_by_category', CAST(row_number() OVER (ORDER BY value DESC, label NULLS LAST) AS INTEGER), label, value FROM bycat
UNION ALL
SELECT 'revenue_by_country', CAST(row_number() OVER (ORDER BY value DESC, label NULLS LAST) AS INTEGER), label, value FROM bycountry
UNION ALL
SELECT 'segments', CAST(row_number() OVER (ORDER BY seg_order) AS INTEGER), segment, CAST(cnt AS DECIMAL(20,2)) FROM seg
