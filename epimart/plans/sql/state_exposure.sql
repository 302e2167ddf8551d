-- Per state over all dates, rows with a case rate: mean case rate and mean poverty share.
SELECT state,
       CAST(SUM(CAST(covid_cases_per_100k AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_cases_per_100k) AS avg_cases_per_100k,
       CAST(SUM(CAST(poverty_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(poverty_pct) AS avg_poverty_pct
FROM int_county_with_demographics
WHERE covid_cases_per_100k IS NOT NULL
GROUP BY state
