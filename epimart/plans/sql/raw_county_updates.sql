-- Raw updates table: every delivered record once per delivery, upper-cased names.
SELECT batch_id AS BATCH_ID, delivered_at AS DELIVERED_AT, record_id AS RECORD_ID,
       county AS COUNTY, county_fips AS COUNTY_FIPS, state AS STATE,
       county_population AS COUNTY_POPULATION,
       health_service_area_number AS HEALTH_SERVICE_AREA_NUMBER,
       health_service_area AS HEALTH_SERVICE_AREA,
       health_service_area_population AS HEALTH_SERVICE_AREA_POPULATION,
       covid_inpatient_bed_utilization AS COVID_INPATIENT_BED_UTILIZATION,
       covid_hospital_admissions_per_100k AS COVID_HOSPITAL_ADMISSIONS_PER_100K,
       covid_cases_per_100k AS COVID_CASES_PER_100K,
       covid_19_community_level AS COVID_19_COMMUNITY_LEVEL,
       date_updated AS DATE_UPDATED
FROM county_updates
