-- The merged county table in the staged county columns.
SELECT county, county_fips, state, county_population, health_service_area,
       covid_cases_per_100k, covid_hospital_admissions_per_100k,
       covid_inpatient_bed_utilization, covid_19_community_level, date_updated
FROM merge_county_updates
