WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
b AS (SELECT DISTINCT invoice_id, product_id FROM cur),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS invoices
    FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.product_a, p.product_b, p.invoices,
       p.invoices / (SELECT count(DISTINCT invoice_id) FROM cur) AS support,
       p.invoices / n.baskets AS confidence
FROM p JOIN n ON p.product_a = n.product_id
