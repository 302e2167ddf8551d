-- State demographics rolled up from county rows; means summed exactly in decimal.
SELECT state_name,
       CAST(SUM(total_population) AS BIGINT) AS total_population,
       CAST(SUM(CAST(median_household_income AS DECIMAL(18,6))) AS DOUBLE)
           / COUNT(median_household_income) AS avg_median_income,
       CAST(SUM(CAST(median_age AS DECIMAL(18,6))) AS DOUBLE) / COUNT(median_age) AS avg_median_age,
       CAST(SUM(elderly_population) AS BIGINT) AS total_elderly,
       CAST(SUM(poverty_population) AS BIGINT) AS total_poverty,
       CAST(SUM(black_population) AS BIGINT) AS total_black,
       CAST(SUM(hispanic_population) AS BIGINT) AS total_hispanic,
       CASE WHEN SUM(total_population) IS NULL OR SUM(total_population) = 0
                 OR SUM(elderly_population) IS NULL THEN NULL
            ELSE CAST(sign(SUM(elderly_population)) * sign(SUM(total_population))
                      * ((2 * abs(SUM(elderly_population)) * 10000 + abs(SUM(total_population)))
                         // (2 * abs(SUM(total_population)))) AS DOUBLE) / 100 END AS elderly_pct,
       CASE WHEN SUM(total_population) IS NULL OR SUM(total_population) = 0
                 OR SUM(poverty_population) IS NULL THEN NULL
            ELSE CAST(sign(SUM(poverty_population)) * sign(SUM(total_population))
                      * ((2 * abs(SUM(poverty_population)) * 10000 + abs(SUM(total_population)))
                         // (2 * abs(SUM(total_population)))) AS DOUBLE) / 100 END AS poverty_pct
FROM stg_census
GROUP BY state_name
