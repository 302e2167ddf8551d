-- Weekly deaths with COVID and pneumonia shares (half away from zero, 2 places), without
-- the national total.  Shares are computed on integers, so they are exact.
SELECT *,
       CASE WHEN covid_19_deaths IS NULL OR total_deaths IS NULL OR total_deaths = 0 THEN NULL
            ELSE CAST(sign(covid_19_deaths) * ((2 * abs(covid_19_deaths) * 10000 + total_deaths)
                      // (2 * total_deaths)) AS DOUBLE) / 100 END AS covid_pct_of_total_deaths,
       CASE WHEN pneumonia_deaths IS NULL OR total_deaths IS NULL OR total_deaths = 0 THEN NULL
            ELSE CAST(sign(pneumonia_deaths) * ((2 * abs(pneumonia_deaths) * 10000 + total_deaths)
                      // (2 * total_deaths)) AS DOUBLE) / 100 END AS pneumonia_pct_of_total_deaths
FROM stg_covid_deaths
WHERE state <> 'United States'
