-- Headline over the 2021 top ten only.
SELECT COUNT(*) AS states_shown, CAST(SUM(total_covid_deaths) AS BIGINT) AS total_covid_deaths,
       AVG(avg_fatality_rate) AS avg_fatality_rate
FROM top_states_by_deaths
