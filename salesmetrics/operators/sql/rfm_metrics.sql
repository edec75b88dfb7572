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
)
SELECT customer_id, recency_days, frequency, monetary FROM metrics
