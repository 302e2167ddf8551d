-- Per state and week (from Monday): mean county admissions, COVID deaths one and two weeks later.
SELECT a.state, a.week_start, a.avg_admissions_per_100k,
       (SELECT CAST(SUM(d.covid_19_deaths) AS BIGINT) FROM int_deaths_by_state d
        WHERE d.state = a.state AND d.week_ending_date >= a.week_start + 7
          AND d.week_ending_date < a.week_start + 14) AS deaths_1_week_later,
       (SELECT CAST(SUM(d.covid_19_deaths) AS BIGINT) FROM int_deaths_by_state d
        WHERE d.state = a.state AND d.week_ending_date >= a.week_start + 14
          AND d.week_ending_date < a.week_start + 21) AS deaths_2_weeks_later
FROM (
    SELECT state, CAST(date_trunc('week', date_updated) AS DATE) AS week_start,
           CAST(SUM(CAST(covid_hospital_admissions_per_100k AS DECIMAL(18,6))) AS DOUBLE)
               / COUNT(covid_hospital_admissions_per_100k) AS avg_admissions_per_100k
    FROM stg_county_covid
    WHERE state IS NOT NULL AND date_updated IS NOT NULL
    GROUP BY ALL
) a
