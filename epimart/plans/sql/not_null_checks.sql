-- The nine not-null rules with their failing row counts and outcome.
SELECT model, column_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
    SELECT 'stg_county_covid' AS model, 'county_fips' AS column_name, 'error' AS severity,
           COUNT(*) FILTER (WHERE county_fips IS NULL) AS failures FROM stg_county_covid
    UNION ALL
    SELECT 'stg_county_covid', 'state', 'error', COUNT(*) FILTER (WHERE state IS NULL)
    FROM stg_county_covid
    UNION ALL
    SELECT 'stg_county_covid', 'covid_cases_per_100k', 'error',
           COUNT(*) FILTER (WHERE covid_cases_per_100k IS NULL) FROM stg_county_covid
    UNION ALL
    SELECT 'stg_covid_deaths', 'state', 'error', COUNT(*) FILTER (WHERE state IS NULL)
    FROM stg_covid_deaths
    UNION ALL
    SELECT 'stg_covid_deaths', 'week_ending_date', 'error',
           COUNT(*) FILTER (WHERE week_ending_date IS NULL) FROM stg_covid_deaths
    UNION ALL
    SELECT 'stg_covid_deaths', 'covid_19_deaths', 'warn',
           COUNT(*) FILTER (WHERE covid_19_deaths IS NULL) FROM stg_covid_deaths
    UNION ALL
    SELECT 'stg_census', 'state_fips', 'error', COUNT(*) FILTER (WHERE state_fips IS NULL)
    FROM stg_census
    UNION ALL
    SELECT 'stg_census', 'county', 'error', COUNT(*) FILTER (WHERE county IS NULL) FROM stg_census
    UNION ALL
    SELECT 'stg_census', 'total_population', 'error',
           COUNT(*) FILTER (WHERE total_population IS NULL) FROM stg_census
) counted
