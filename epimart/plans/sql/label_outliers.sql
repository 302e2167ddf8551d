-- Scatter points labelled with the state name when the state is an outlier.
SELECT p.state, p.avg_poverty_pct, p.avg_cases_per_100k,
       CASE WHEN o.state IS NOT NULL THEN p.state ELSE '' END AS label
FROM poverty_vs_cases p
LEFT JOIN outlier_states o ON o.state = p.state
WHERE p.state <> 'Puerto Rico' AND p.avg_poverty_pct IS NOT NULL
  AND p.avg_cases_per_100k IS NOT NULL
