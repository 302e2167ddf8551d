-- Weekly state indicators: each deaths row paired with every county summary row and every
-- rolling row of its state in the same Monday-start week.
SELECT d.state, d.week_ending_date, d.covid_19_deaths, d.total_deaths,
       d.covid_pct_of_total_deaths, d.percent_of_expected_deaths,
       d.pneumonia_pct_of_total_deaths,
       s.avg_cases_per_100k, s.avg_hospital_admissions_per_100k, s.avg_bed_utilization,
       s.county_count, r.rolling_7day_avg_cases_per_100k,
       CASE WHEN d.percent_of_expected_deaths >= 150 THEN 'Severe Excess'
            WHEN d.percent_of_expected_deaths >= 120 THEN 'High Excess'
            WHEN d.percent_of_expected_deaths >= 100 THEN 'Above Expected'
            ELSE 'Within Expected' END AS excess_death_tier,
       d.percent_of_expected_deaths - 100 AS excess_death_pct
FROM int_deaths_by_state d
LEFT JOIN state_date_summary s
  ON d.state = s.state
 AND CAST(date_trunc('week', d.week_ending_date) AS DATE) = CAST(date_trunc('week', s.date_updated) AS DATE)
LEFT JOIN rolling_case_rate r
  ON d.state = r.state
 AND CAST(date_trunc('week', d.week_ending_date) AS DATE) = CAST(date_trunc('week', r.date_updated) AS DATE)
