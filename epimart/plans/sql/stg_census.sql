-- Typed county demographics with the state name of the two-digit code.
SELECT c.NAME AS county_name, c.STATE AS state_fips, c.COUNTY AS county,
       CAST(c.B01003_001E AS BIGINT) AS total_population,
       CAST(c.B19013_001E AS BIGINT) AS median_household_income,
       CAST(c.B01002_001E AS DOUBLE) AS median_age,
       CAST(c.B02001_002E AS BIGINT) AS white_population,
       CAST(c.B02001_003E AS BIGINT) AS black_population,
       CAST(c.B03003_003E AS BIGINT) AS hispanic_population,
       CAST(c.B17001_002E AS BIGINT) AS poverty_population,
       CAST(c.B01001_006E AS BIGINT) AS elderly_population,
       s.state_name
FROM raw_census c
LEFT JOIN state_codes s ON s.state_fips = c.STATE
