-- Delivered county records that pass validation, typed like the staged county rows.
SELECT u.county, u.county_fips, u.state, CAST(u.county_population AS BIGINT) AS county_population,
       u.health_service_area,
       CAST(u.covid_cases_per_100k AS DOUBLE) AS covid_cases_per_100k,
       CAST(u.covid_hospital_admissions_per_100k AS DOUBLE) AS covid_hospital_admissions_per_100k,
       CAST(u.covid_inpatient_bed_utilization AS DOUBLE) AS covid_inpatient_bed_utilization,
       u.covid_19_community_level,
       CAST(LEFT(u.date_updated, 10) AS DATE) AS date_updated,
       u.batch_id, u.delivered_at
FROM county_updates u
WHERE NOT EXISTS (SELECT 1 FROM quarantine_county_updates q
                  WHERE q.batch_id = u.batch_id AND q.record_id = u.record_id)
