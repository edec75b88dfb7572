WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
s AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(DISTINCT invoice_id) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS lifetime_value,
           CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.country, s.first_order_date, s.last_order_date,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(s.lifetime_value, 0) AS DECIMAL(20,2)) AS lifetime_value,
       CAST(coalesce(s.returned_units, 0) AS BIGINT) AS returned_units
FROM customers c LEFT JOIN s ON c.customer_id = s.customer_id
