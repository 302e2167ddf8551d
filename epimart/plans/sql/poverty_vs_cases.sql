-- 2021 per state: mean weekly poverty share against mean county case rate, each side
-- averaged over its own rows.
SELECT v.state, v.avg_poverty_pct, g.avg_cases_per_100k
FROM (
    SELECT state, CAST(SUM(CAST(poverty_pct AS DECIMAL(18,6))) AS DOUBLE) / COUNT(poverty_pct)
               AS avg_poverty_pct
    FROM mart_demographic_vulnerability
    WHERE state IS NOT NULL AND year(week_ending_date) = 2021
    GROUP BY state
) v
JOIN (
    SELECT state, CAST(SUM(CAST(covid_cases_per_100k AS DECIMAL(18,6))) AS DOUBLE)
               / COUNT(covid_cases_per_100k) AS avg_cases_per_100k
    FROM mart_geographic_analysis
    WHERE year(date_updated) = 2021
    GROUP BY state
) g ON v.state = g.state
