WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT product_id,
           CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
           CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
           CAST(coalesce(-sum(revenue) FILTER (WHERE quantity < 0), 0) AS DECIMAL(20,2)) AS returned_value
    FROM cur GROUP BY product_id
)
SELECT a.product_id, p.product_name, p.category, a.sold_units, a.returned_units, a.returned_value,
       CASE WHEN a.sold_units <> 0 THEN a.returned_units / a.sold_units END AS return_rate
FROM a JOIN products p ON a.product_id = p.product_id
