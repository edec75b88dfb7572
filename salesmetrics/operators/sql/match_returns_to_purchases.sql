WITH cur AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
),
counted AS (
    SELECT *, coalesce(sum(quantity) FILTER (quantity > 0) OVER w, 0) AS sold,
           coalesce(sum(-quantity) FILTER (quantity < 0) OVER w, 0) AS back
    FROM cur WHERE quantity <> 0 AND customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_date, quantity < 0, invoice_id, line_no
                 ROWS UNBOUNDED PRECEDING)
),
excess AS (
    SELECT *, greatest(0, max(back - sold) OVER w) AS lost
    FROM counted
    WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_date, quantity < 0, invoice_id, line_no
                 ROWS UNBOUNDED PRECEDING)
),
returns AS (
    SELECT *, back - lost AS upto, lost - coalesce(lag(lost) OVER w, 0) AS unmatched
    FROM excess
    WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_date, quantity < 0, invoice_id, line_no)
    QUALIFY quantity < 0
)
SELECT r.invoice_id, r.line_no, p.invoice_id, p.line_no,
       CAST(least(r.upto, p.sold) - greatest(r.upto + r.quantity + r.unmatched, p.sold - p.quantity) AS BIGINT) AS units,
       CAST(r.order_date - p.order_date AS INTEGER) AS days_kept
FROM returns r JOIN counted p USING (customer_id, product_id)
WHERE p.quantity > 0 AND least(r.upto, p.sold) > greatest(r.upto + r.quantity + r.unmatched, p.sold - p.quantity)
UNION ALL
SELECT invoice_id, line_no, NULL, NULL, CAST(unmatched AS BIGINT), NULL FROM returns WHERE unmatched > 0
UNION ALL
SELECT invoice_id, line_no, NULL, NULL, -quantity, NULL FROM cur WHERE quantity < 0 AND customer_id IS NULL
