WITH versions AS (
    SELECT *, batch_id IN (SELECT batch_id FROM invoice_lines
                           WHERE ingested_at >= TIMESTAMPTZ '2025-11-01' AND ingested_at < TIMESTAMPTZ '2025-12-01') AS gone
    FROM (SELECT DISTINCT * FROM invoice_lines)
),
cur AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1),
remaining AS (
    SELECT * FROM versions WHERE NOT gone
    QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1
)
SELECT c.invoice_id, c.line_no, CASE WHEN r.invoice_id IS NULL THEN 'removed' ELSE 'restored' END,
       c.order_date, r.order_date, c.quantity, r.quantity, c.revenue, r.revenue
FROM cur c LEFT JOIN remaining r USING (invoice_id, line_no)
WHERE c.gone
