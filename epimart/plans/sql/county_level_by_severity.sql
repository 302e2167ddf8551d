-- County-year community level from the greatest score.
SELECT state, county, year,
       CASE community_level_score WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' END
           AS community_level,
       community_level_score
FROM (
    SELECT state, county, CAST(year(date_updated) AS BIGINT) AS year,
           MAX(community_level_score) AS community_level_score
    FROM mart_geographic_analysis
    GROUP BY state, county, year(date_updated)
) per_year
