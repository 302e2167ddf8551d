-- Raw weekly records repeated per place and week-ending date.
SELECT STATE AS state, week AS week_ending_date, CAST(SUM(copies) AS BIGINT) AS records,
       COUNT(*) AS distinct_records
FROM (
    SELECT *, COUNT(*) AS copies
    FROM (SELECT *, TRY_CAST(LEFT(WEEK_ENDING_DATE, 10) AS DATE) AS week
          FROM raw_deaths WHERE STATE IS NOT NULL AND "GROUP" = 'By Week') weekly
    GROUP BY ALL
) per_row
GROUP BY STATE, week
HAVING SUM(copies) > 1
