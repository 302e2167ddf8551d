-- Delivered county records that cannot be staged, with the reason.
SELECT *
FROM (
    SELECT *,
           CASE WHEN county_fips IS NULL THEN 'missing_fips'
                WHEN date_updated IS NOT NULL
                     AND NOT COALESCE(regexp_matches(date_updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
                                      AND TRY_CAST(LEFT(date_updated, 10) AS DATE) IS NOT NULL, FALSE)
                    THEN 'bad_date'
                WHEN (county_population IS NOT NULL
                      AND NOT regexp_matches(county_population, '^[+-]?[0-9]+$'))
                  OR (covid_inpatient_bed_utilization IS NOT NULL
                      AND NOT regexp_matches(covid_inpatient_bed_utilization,
                                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
                  OR (covid_hospital_admissions_per_100k IS NOT NULL
                      AND NOT regexp_matches(covid_hospital_admissions_per_100k,
                                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
                  OR (covid_cases_per_100k IS NOT NULL
                      AND NOT regexp_matches(covid_cases_per_100k,
                                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
                    THEN 'bad_number'
           END AS reason
    FROM county_updates
) flagged
WHERE reason IS NOT NULL
