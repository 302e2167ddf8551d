-- Per state and calendar year over the vulnerability mart.
SELECT state, CAST(year(week_ending_date) AS BIGINT) AS year,
       CAST(SUM(CAST(elderly_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(elderly_pct) AS avg_elderly_pct,
       CAST(SUM(CAST(poverty_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(poverty_pct) AS avg_poverty_pct,
       CAST(SUM(CAST(elderly_vulnerability_index AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(elderly_vulnerability_index) AS avg_vulnerability,
       CAST(SUM(CAST(socioeconomic_impact_score AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(socioeconomic_impact_score) AS avg_socioeconomic_impact,
       MAX(vulnerability_tier) AS vulnerability_tier
FROM mart_demographic_vulnerability
WHERE state IS NOT NULL
GROUP BY state, year(week_ending_date)
