-- Weekly state vulnerability tiers, mortality burden and poverty tier.
SELECT s.state, s.week_ending_date, s.covid_19_deaths, s.total_deaths,
       s.covid_pct_of_total_deaths, s.percent_of_expected_deaths, s.total_population,
       s.avg_median_income, s.avg_median_age, s.elderly_pct, s.poverty_pct,
       s.elderly_vulnerability_index, s.socioeconomic_impact_score,
       CASE WHEN s.elderly_vulnerability_index >= 2 THEN 'High Risk'
            WHEN s.elderly_vulnerability_index >= 1 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS vulnerability_tier,
       CAST(ROUND(CAST(COALESCE(s.covid_pct_of_total_deaths, 0) AS DECIMAL(12,2))
                  * CAST(COALESCE(s.percent_of_expected_deaths, 0) AS DECIMAL(18,6)) * 0.01, 4)
            AS DOUBLE) AS mortality_burden_index,
       c.avg_cases_per_100k AS state_avg_cases_per_100k,
       c.avg_poverty_pct AS state_avg_poverty_pct,
       CASE WHEN c.avg_poverty_pct > 15 THEN 'High Poverty'
            WHEN c.avg_poverty_pct > 10 THEN 'Medium Poverty'
            ELSE 'Low Poverty' END AS poverty_tier
FROM int_state_demographics s
LEFT JOIN state_exposure c ON s.state = c.state
WHERE s.state IS NOT NULL
