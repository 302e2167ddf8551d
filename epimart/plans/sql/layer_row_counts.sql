-- Row counts of the nine models.
SELECT 'stg_county_covid' AS model, COUNT(*) AS row_count FROM stg_county_covid
UNION ALL SELECT 'stg_covid_deaths', COUNT(*) FROM stg_covid_deaths
UNION ALL SELECT 'stg_census', COUNT(*) FROM stg_census
UNION ALL SELECT 'int_deaths_by_state', COUNT(*) FROM int_deaths_by_state
UNION ALL SELECT 'int_county_with_demographics', COUNT(*) FROM int_county_with_demographics
UNION ALL SELECT 'int_state_demographics', COUNT(*) FROM int_state_demographics
UNION ALL SELECT 'mart_public_health_kpis', COUNT(*) FROM mart_public_health_kpis
UNION ALL SELECT 'mart_geographic_analysis', COUNT(*) FROM mart_geographic_analysis
UNION ALL SELECT 'mart_demographic_vulnerability', COUNT(*) FROM mart_demographic_vulnerability
