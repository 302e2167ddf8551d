-- Weekly indicators next to the vulnerability tiers of the same state and week.
SELECT k.state, k.week_ending_date, k.covid_19_deaths, k.avg_cases_per_100k,
       k.rolling_7day_avg_cases_per_100k, k.county_count, k.excess_death_tier,
       v.vulnerability_tier, v.mortality_burden_index, v.socioeconomic_impact_score, v.poverty_tier
FROM mart_public_health_kpis k
LEFT JOIN mart_demographic_vulnerability v
  ON v.state = k.state AND v.week_ending_date = k.week_ending_date
