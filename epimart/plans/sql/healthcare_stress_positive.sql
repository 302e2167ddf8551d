-- Scored county rows with a case rate, healthcare stress taken positive.
SELECT county, county_fips, state, date_updated, covid_cases_per_100k,
       covid_hospital_admissions_per_100k, covid_inpatient_bed_utilization,
       covid_19_community_level, total_population, median_age, elderly_pct, poverty_pct,
       elderly_vulnerability_index,
       CAST(CASE covid_19_community_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2
                                          WHEN 'High' THEN 3 END AS BIGINT) AS community_level_score,
       CAST(ROUND(CAST(COALESCE(covid_inpatient_bed_utilization, 0) AS DECIMAL(18,6))
                  * CAST(COALESCE(covid_hospital_admissions_per_100k, 0) AS DECIMAL(18,6)), 4)
            AS DOUBLE) AS healthcare_stress_score
FROM int_county_with_demographics
WHERE covid_cases_per_100k IS NOT NULL
