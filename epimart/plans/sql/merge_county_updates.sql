-- Staged county rows with the latest valid delivery of each key applied: keys with updates
-- take the distinct rows of their latest delivery, other keys keep their base rows.
SELECT county, county_fips, state, county_population, health_service_area,
       covid_cases_per_100k, covid_hospital_admissions_per_100k,
       covid_inpatient_bed_utilization, covid_19_community_level, date_updated,
       CAST(NULL AS BIGINT) AS batch_id
FROM stg_county_covid b
WHERE NOT EXISTS (SELECT 1 FROM valid_county_updates u
                  WHERE u.county_fips = b.county_fips AND u.date_updated = b.date_updated)
UNION ALL
SELECT DISTINCT county, county_fips, state, county_population, health_service_area,
       covid_cases_per_100k, covid_hospital_admissions_per_100k,
       covid_inpatient_bed_utilization, covid_19_community_level, date_updated, batch_id
FROM (SELECT *, MAX(delivered_at) OVER (PARTITION BY county_fips, date_updated) AS newest
      FROM valid_county_updates) u
WHERE delivered_at = newest
