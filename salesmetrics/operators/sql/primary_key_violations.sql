SELECT invoice_id, line_no, count(*) AS occurrences, count(DISTINCT ingested_at) AS versions
FROM invoice_lines GROUP BY invoice_id, line_no HAVING count(*) > 1
