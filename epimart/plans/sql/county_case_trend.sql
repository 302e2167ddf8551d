-- Per county and report date with a case rate: the rate (exact mean of the day's rows), the
-- previous reported rate and the change.
SELECT state, county_fips, date_updated, case_rate, previous_case_rate,
       case_rate - previous_case_rate AS case_rate_change
FROM (
    SELECT state, county_fips, date_updated, case_rate,
           lag(case_rate) OVER (PARTITION BY county_fips ORDER BY date_updated) AS previous_case_rate
    FROM (
        SELECT county_fips, date_updated, MAX(state) AS state,
               CAST(SUM(CAST(covid_cases_per_100k AS DECIMAL(18,6))) AS DOUBLE)
                   / COUNT(covid_cases_per_100k) AS case_rate
        FROM int_county_with_demographics
        WHERE covid_cases_per_100k IS NOT NULL
        GROUP BY county_fips, date_updated
    ) per_report
) t
