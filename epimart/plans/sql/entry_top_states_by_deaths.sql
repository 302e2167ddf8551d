-- The 2021 top ten states by COVID deaths from the weekly deaths alone.
SELECT row_number() OVER (ORDER BY total_covid_deaths DESC NULLS LAST, state) AS rank,
       state, total_covid_deaths, avg_fatality_rate, avg_excess_mortality
FROM (
    SELECT state, CAST(SUM(covid_19_deaths) AS BIGINT) AS total_covid_deaths,
           CAST(SUM(CAST(covid_pct_of_total_deaths AS DECIMAL(18,6))) AS DOUBLE)
               / COUNT(covid_pct_of_total_deaths) AS avg_fatality_rate,
           CAST(SUM(CAST(percent_of_expected_deaths AS DECIMAL(18,6))) AS DOUBLE)
               / COUNT(percent_of_expected_deaths) AS avg_excess_mortality
    FROM int_deaths_by_state
    WHERE covid_19_deaths IS NOT NULL AND year(week_ending_date) = 2021
    GROUP BY state
) per_state
QUALIFY row_number() OVER (ORDER BY total_covid_deaths DESC NULLS LAST, state) <= 10
