WITH RECURSIVE cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
b AS (SELECT DISTINCT invoice_id, product_id FROM cur),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS invoices
    FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
),
e AS (SELECT product_a AS a, product_b AS b FROM p UNION SELECT product_b, product_a FROM p),
reach(node, root) AS (
    SELECT a, a FROM e
    UNION
    SELECT e.b, r.root FROM reach r JOIN e ON r.node = e.a
),
comp AS (SELECT node, min(root) AS component_id FROM reach GROUP BY node)
SELECT node AS product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
