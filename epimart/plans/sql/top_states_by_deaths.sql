-- The 2021 top ten states by COVID deaths, ties by name.
SELECT row_number() OVER (ORDER BY total_covid_deaths DESC NULLS LAST, state) AS rank,
       state, total_covid_deaths, avg_fatality_rate, avg_excess_mortality
FROM state_year_overview
WHERE year = 2021
QUALIFY row_number() OVER (ORDER BY total_covid_deaths DESC NULLS LAST, state) <= 10
