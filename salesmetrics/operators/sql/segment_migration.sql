WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
before_lines AS (SELECT * FROM cur WHERE order_date <= DATE '2024-12-31'),
b_stats AS (
    SELECT customer_id, max(order_date) AS last_order_date,
           count(DISTINCT invoice_id) AS frequency,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS monetary
    FROM before_lines GROUP BY customer_id
),
b_metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM before_lines) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
           frequency, monetary
    FROM b_stats WHERE customer_id IS NOT NULL
),
b_scores AS (
    SELECT *,
           CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM b_metrics
),
b_segments AS (
    SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
                WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
                WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
                ELSE 'Churn Risk' END AS customer_segment
    FROM b_scores
),
a_stats AS (
    SELECT customer_id, max(order_date) AS last_order_date,
           count(DISTINCT invoice_id) AS frequency,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS monetary
    FROM cur GROUP BY customer_id
),
a_metrics AS (
    SELECT customer_id,
           CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM cur) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
           frequency, monetary
    FROM a_stats WHERE customer_id IS NOT NULL
),
a_scores AS (
    SELECT *,
           CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM a_metrics
),
a_segments AS (
    SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
                WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
                WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
                ELSE 'Churn Risk' END AS customer_segment
    FROM a_scores
)
SELECT coalesce(b.customer_segment, 'New') AS from_segment, a.customer_segment AS to_segment, count(*) AS customers
FROM a_segments a LEFT JOIN b_segments b ON a.customer_id = b.customer_id GROUP BY 1, 2
