-- Per state and report date: counties reporting admissions, counties at or above 20 per 100k,
-- their share (half away from zero, 2 places), the highest value and its county.
SELECT state, date_updated, counties_reporting, counties_high,
       CAST((2 * counties_high * 10000 + counties_reporting) // (2 * counties_reporting) AS DOUBLE)
           / 100 AS high_share_pct,
       max_admissions_per_100k, county_fips_of_max
FROM (
    SELECT state, date_updated, COUNT(*) AS counties_reporting,
           COUNT(*) FILTER (WHERE admissions >= 20) AS counties_high,
           MAX(admissions) AS max_admissions_per_100k,
           arg_min(county_fips, (-admissions, county_fips)) AS county_fips_of_max
    FROM (
        SELECT state, date_updated, county_fips,
               MAX(covid_hospital_admissions_per_100k) AS admissions
        FROM int_county_with_demographics
        WHERE covid_hospital_admissions_per_100k IS NOT NULL
        GROUP BY state, date_updated, county_fips
    ) per_county
    GROUP BY state, date_updated
) per_date
