-- Per state and year: deaths, expected deaths (each week rounded to whole deaths) and excess.
SELECT state, year, COUNT(*) AS weeks, CAST(SUM(total_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(expected) AS BIGINT) AS expected_deaths,
       CAST(SUM(total_deaths) - SUM(expected) AS BIGINT) AS excess_deaths
FROM (
    SELECT state, CAST(year(week_ending_date) AS BIGINT) AS year, total_deaths,
           (2 * total_deaths * 100000000 + CAST(round(percent_of_expected_deaths * 1000000) AS BIGINT))
               // (2 * CAST(round(percent_of_expected_deaths * 1000000) AS BIGINT)) AS expected
    FROM int_deaths_by_state
    WHERE total_deaths IS NOT NULL AND percent_of_expected_deaths > 0
      AND week_ending_date IS NOT NULL
) weekly
GROUP BY state, year
