-- For every state and year, the twenty counties with the highest mean case rate.
SELECT state, year,
       row_number() OVER (PARTITION BY state, year
                          ORDER BY avg_cases_per_100k DESC NULLS LAST, county NULLS LAST) AS rank,
       county, avg_cases_per_100k, community_level, community_level_score
FROM county_year_summary
WHERE state IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, year
                           ORDER BY avg_cases_per_100k DESC NULLS LAST, county NULLS LAST) <= 20
