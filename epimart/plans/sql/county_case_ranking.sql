-- The first selectable state's full county ranking by mean case rate in 2022.
SELECT row_number() OVER (ORDER BY avg_cases_per_100k DESC NULLS LAST, county NULLS LAST) AS rank,
       county, avg_cases_per_100k, community_level, community_level_score, elderly_pct, poverty_pct
FROM county_year_summary
WHERE year = 2022
  AND state = (SELECT MIN(state) FROM county_year_summary WHERE state IS NOT NULL)
