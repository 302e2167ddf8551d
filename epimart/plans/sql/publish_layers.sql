-- Published objects by layer, with their row counts.
SELECT CASE WHEN kind = 'view' THEN 'SILVER' ELSE 'GOLD' END AS layer, model, kind, row_count
FROM (
    SELECT model, CASE WHEN model LIKE 'mart_%' THEN 'table' ELSE 'view' END AS kind, row_count
    FROM layer_row_counts
) published
