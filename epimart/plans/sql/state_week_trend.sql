-- Per state and week: COVID deaths and share next to the previous week's.
SELECT state, week_ending_date, covid_19_deaths, covid_pct_of_total_deaths,
       previous_covid_19_deaths, previous_covid_pct,
       covid_19_deaths - previous_covid_19_deaths AS covid_19_deaths_change,
       CAST(CAST(covid_pct_of_total_deaths AS DECIMAL(12,2))
            - CAST(previous_covid_pct AS DECIMAL(12,2)) AS DOUBLE) AS covid_pct_change
FROM (
    SELECT state, week_ending_date, covid_19_deaths, covid_pct_of_total_deaths,
           CASE WHEN week_ending_date - lag(week_ending_date) OVER w = 7
                THEN lag(covid_19_deaths) OVER w END AS previous_covid_19_deaths,
           CASE WHEN week_ending_date - lag(week_ending_date) OVER w = 7
                THEN lag(covid_pct_of_total_deaths) OVER w END AS previous_covid_pct
    FROM int_deaths_by_state
    WHERE week_ending_date IS NOT NULL
    WINDOW w AS (PARTITION BY state ORDER BY week_ending_date)
) t
