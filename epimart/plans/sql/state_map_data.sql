-- 2021 state totals with postal codes; places without one are dropped.
SELECT o.state, s.state_code, o.year, o.total_covid_deaths, o.avg_fatality_rate,
       o.avg_excess_mortality
FROM state_year_overview o
JOIN state_codes s ON s.state_name = o.state
WHERE o.year = 2021
