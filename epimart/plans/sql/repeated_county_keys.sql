-- County keys with more than one staged row, with their number of distinct rows.
SELECT county_fips, date_updated, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows
FROM (
    SELECT county, county_fips, state, county_population, health_service_area,
           covid_cases_per_100k, covid_hospital_admissions_per_100k,
           covid_inpatient_bed_utilization, covid_19_community_level, date_updated,
           COUNT(*) AS copies
    FROM stg_county_covid
    GROUP BY ALL
) per_row
GROUP BY county_fips, date_updated
HAVING SUM(copies) > 1
