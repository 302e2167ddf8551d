-- Typed county rows that have a FIPS code.
SELECT COUNTY AS county, COUNTY_FIPS AS county_fips, STATE AS state,
       CAST(COUNTY_POPULATION AS BIGINT) AS county_population,
       HEALTH_SERVICE_AREA AS health_service_area,
       CAST(COVID_CASES_PER_100K AS DOUBLE) AS covid_cases_per_100k,
       CAST(COVID_HOSPITAL_ADMISSIONS_PER_100K AS DOUBLE) AS covid_hospital_admissions_per_100k,
       CAST(COVID_INPATIENT_BED_UTILIZATION AS DOUBLE) AS covid_inpatient_bed_utilization,
       COVID_19_COMMUNITY_LEVEL AS covid_19_community_level,
       CAST(LEFT(DATE_UPDATED, 10) AS DATE) AS date_updated
FROM raw_county
WHERE COUNTY_FIPS IS NOT NULL
