-- Per state and calendar year over the weekly indicators (pairing repeats count).
SELECT state, CAST(year(week_ending_date) AS BIGINT) AS year,
       CAST(SUM(covid_19_deaths) AS BIGINT) AS total_covid_deaths,
       CAST(SUM(CAST(covid_pct_of_total_deaths AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_pct_of_total_deaths) AS avg_fatality_rate,
       CAST(SUM(CAST(percent_of_expected_deaths AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(percent_of_expected_deaths) AS avg_excess_mortality
FROM mart_public_health_kpis
WHERE state <> 'United States' AND covid_19_deaths IS NOT NULL
GROUP BY state, year(week_ending_date)
