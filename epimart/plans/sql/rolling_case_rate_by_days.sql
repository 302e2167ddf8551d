-- Calendar seven-day mean of each state's daily mean case rate, each date once.
SELECT a.state, a.date_updated,
       CAST(SUM(CAST(b.avg_cases_per_100k AS DECIMAL(30,9))) AS DOUBLE)
           / COUNT(b.avg_cases_per_100k) AS rolling_7day_avg_cases_per_100k,
       COUNT(b.avg_cases_per_100k) AS days_covered
FROM state_date_summary a
JOIN state_date_summary b
  ON a.state IS NOT DISTINCT FROM b.state
 AND b.date_updated BETWEEN a.date_updated - INTERVAL 6 DAY AND a.date_updated
GROUP BY a.state, a.date_updated
