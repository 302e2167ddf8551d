-- County series left-joined to census demographics on state code || county code.
-- Shares and the index are rounded half away from zero on the exact value (case rates have
-- at most six decimals, so they are exact in millionths).
SELECT c.county, c.county_fips, c.state, c.date_updated, c.covid_cases_per_100k,
       c.covid_hospital_admissions_per_100k, c.covid_inpatient_bed_utilization,
       c.covid_19_community_level,
       d.total_population, d.median_household_income, d.median_age, d.poverty_population,
       d.elderly_population, d.hispanic_population, d.black_population,
       CASE WHEN d.elderly_population IS NULL OR d.total_population IS NULL
                 OR d.total_population = 0 THEN NULL
            ELSE CAST(sign(d.elderly_population) * sign(d.total_population)
                      * ((2 * abs(d.elderly_population) * 10000 + abs(d.total_population))
                         // (2 * abs(d.total_population))) AS DOUBLE) / 100 END AS elderly_pct,
       CASE WHEN d.poverty_population IS NULL OR d.total_population IS NULL
                 OR d.total_population = 0 THEN NULL
            ELSE CAST(sign(d.poverty_population) * sign(d.total_population)
                      * ((2 * abs(d.poverty_population) * 10000 + abs(d.total_population))
                         // (2 * abs(d.total_population))) AS DOUBLE) / 100 END AS poverty_pct,
       CASE WHEN d.elderly_population IS NULL OR d.total_population IS NULL
                 OR d.total_population = 0 OR c.covid_cases_per_100k IS NULL THEN NULL
            ELSE CAST(sign(d.elderly_population) * sign(d.total_population)
                      * sign(c.covid_cases_per_100k)
                      * ((2 * abs(CAST(d.elderly_population AS HUGEINT))
                            * abs(CAST(round(c.covid_cases_per_100k * 1000000) AS HUGEINT)) * 100
                          + abs(d.total_population) * 1000000)
                         // (2 * abs(CAST(d.total_population AS HUGEINT)) * 1000000)) AS DOUBLE)
                 / 100 END AS elderly_vulnerability_index
FROM stg_county_covid c
LEFT JOIN stg_census d ON c.county_fips = d.state_fips || d.county
