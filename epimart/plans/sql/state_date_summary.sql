-- Per state and report date: exact means of the three measures and distinct counties.
SELECT state, date_updated,
       CAST(SUM(CAST(covid_cases_per_100k AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_cases_per_100k) AS avg_cases_per_100k,
       CAST(SUM(CAST(covid_hospital_admissions_per_100k AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_hospital_admissions_per_100k) AS avg_hospital_admissions_per_100k,
       CAST(SUM(CAST(covid_inpatient_bed_utilization AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(covid_inpatient_bed_utilization) AS avg_bed_utilization,
       COUNT(DISTINCT county_fips) AS county_count
FROM int_county_with_demographics
GROUP BY state, date_updated
