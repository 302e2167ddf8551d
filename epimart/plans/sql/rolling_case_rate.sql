-- Brute force: number every county row of a state by (date, FIPS, case rate NULLs last), take
-- the exact mean over each row and the six rows before it, keep each date's first row.
SELECT state, date_updated, rolling_7day_avg_cases_per_100k
FROM (
    SELECT state, date_updated, rn,
           CAST(SUM(CAST(c AS DECIMAL(18,6))) OVER w AS DOUBLE) / COUNT(c) OVER w
               AS rolling_7day_avg_cases_per_100k
    FROM (
        SELECT state, date_updated, covid_cases_per_100k AS c,
               row_number() OVER (PARTITION BY state
                                  ORDER BY date_updated, county_fips,
                                           covid_cases_per_100k NULLS LAST) AS rn
        FROM int_county_with_demographics
    ) ordered
    WINDOW w AS (PARTITION BY state ORDER BY rn ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) framed
QUALIFY row_number() OVER (PARTITION BY state, date_updated ORDER BY rn) = 1
