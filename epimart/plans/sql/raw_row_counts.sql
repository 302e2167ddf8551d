-- Row counts of the three raw tables.
SELECT 'COUNTY_COVID_DATA' AS table_name, COUNT(*) AS row_count FROM raw_county
UNION ALL SELECT 'COVID_DEATHS_DATA', COUNT(*) FROM raw_deaths
UNION ALL SELECT 'CENSUS_DATA', COUNT(*) FROM raw_census
