-- Per state, county name and calendar year over rows with a case rate.
SELECT state, county, CAST(year(date_updated) AS BIGINT) AS year,
       CAST(SUM(CAST(covid_cases_per_100k AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_cases_per_100k) AS avg_cases_per_100k,
       MAX(covid_19_community_level) AS community_level,
       CAST(SUM(CAST(elderly_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(elderly_pct) AS elderly_pct,
       CAST(SUM(CAST(poverty_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(poverty_pct) AS poverty_pct,
       MAX(community_level_score) AS community_level_score
FROM mart_geographic_analysis
WHERE covid_cases_per_100k IS NOT NULL
GROUP BY state, county, year(date_updated)
