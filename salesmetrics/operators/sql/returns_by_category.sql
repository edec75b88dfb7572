WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
a AS (
    SELECT p.category, count(*) FILTER (WHERE c.quantity < 0) AS return_lines,
           CAST(coalesce(-sum(c.quantity) FILTER (WHERE c.quantity < 0), 0) AS BIGINT) AS returned_units,
           CAST(coalesce(-sum(c.revenue) FILTER (WHERE c.quantity < 0), 0) AS DECIMAL(20,2)) AS returned_value,
           CAST(coalesce(sum(c.quantity) FILTER (WHERE c.quantity > 0), 0) AS BIGINT) AS sold_units
    FROM cur c JOIN products p ON c.product_id = p.product_id GROUP BY p.category
)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM a
