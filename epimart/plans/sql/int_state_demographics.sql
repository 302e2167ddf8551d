-- Weekly state deaths left-joined to state demographics on the state name.
SELECT d.state, d.week_ending_date, d.covid_19_deaths, d.total_deaths,
       d.percent_of_expected_deaths, d.covid_pct_of_total_deaths,
       s.total_population, s.avg_median_income, s.avg_median_age, s.elderly_pct, s.poverty_pct,
       CAST(ROUND(CAST(s.elderly_pct AS DECIMAL(12,2))
                  * CAST(d.covid_pct_of_total_deaths AS DECIMAL(12,2)) * 0.01, 2) AS DOUBLE)
           AS elderly_vulnerability_index,
       CAST(ROUND(CAST(s.poverty_pct AS DECIMAL(12,2))
                  * CAST(d.percent_of_expected_deaths AS DECIMAL(18,6)) * 0.01, 2) AS DOUBLE)
           AS socioeconomic_impact_score
FROM int_deaths_by_state d
LEFT JOIN state_census s ON d.state = s.state_name
