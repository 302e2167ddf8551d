-- For every year, the ten states with most COVID deaths.
SELECT year, row_number() OVER (PARTITION BY year ORDER BY total_covid_deaths DESC NULLS LAST, state) AS rank,
       state, total_covid_deaths, avg_fatality_rate, avg_excess_mortality
FROM state_year_overview
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_covid_deaths DESC NULLS LAST, state) <= 10
