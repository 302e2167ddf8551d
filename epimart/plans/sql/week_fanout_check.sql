-- State weeks with more than one county report date.
SELECT state, CAST(date_trunc('week', date_updated) AS DATE) AS week_start,
       COUNT(DISTINCT date_updated) AS report_dates
FROM state_date_summary
GROUP BY state, CAST(date_trunc('week', date_updated) AS DATE)
HAVING COUNT(DISTINCT date_updated) > 1
