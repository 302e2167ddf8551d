-- Typed weekly deaths, one row per place and week: latest year and week labels (as text,
-- NULL first), then the larger measures (NULL last).
SELECT state, week_ending_date, mmwr_week, year, covid_19_deaths, total_deaths,
       pneumonia_deaths, influenza_deaths, percent_of_expected_deaths
FROM (
    SELECT STATE AS state,
           CAST(LEFT(WEEK_ENDING_DATE, 10) AS DATE) AS week_ending_date,
           MMWR_WEEK AS mmwr_week, YEAR AS year,
           TRY_CAST(TRY_CAST(COVID_19_DEATHS AS DECIMAL(38,0)) AS BIGINT) AS covid_19_deaths,
           TRY_CAST(TRY_CAST(TOTAL_DEATHS AS DECIMAL(38,0)) AS BIGINT) AS total_deaths,
           TRY_CAST(TRY_CAST(PNEUMONIA_DEATHS AS DECIMAL(38,0)) AS BIGINT) AS pneumonia_deaths,
           TRY_CAST(TRY_CAST(INFLUENZA_DEATHS AS DECIMAL(38,0)) AS BIGINT) AS influenza_deaths,
           TRY_CAST(PERCENT_OF_EXPECTED_DEATHS AS DOUBLE) AS percent_of_expected_deaths
    FROM death_records
    WHERE STATE IS NOT NULL AND "GROUP" = 'By Week'
) t
QUALIFY row_number() OVER (
    PARTITION BY state, week_ending_date
    ORDER BY year DESC NULLS FIRST, mmwr_week DESC NULLS FIRST,
             covid_19_deaths DESC NULLS LAST, total_deaths DESC NULLS LAST,
             pneumonia_deaths DESC NULLS LAST, influenza_deaths DESC NULLS LAST,
             percent_of_expected_deaths DESC NULLS LAST) = 1
