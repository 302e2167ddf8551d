-- Per state and report date: counties at each community level (a county's greatest level
-- that date), and counties without an exact level label.
SELECT state, date_updated,
       COUNT(*) FILTER (WHERE score = 1) AS counties_low,
       COUNT(*) FILTER (WHERE score = 2) AS counties_medium,
       COUNT(*) FILTER (WHERE score = 3) AS counties_high,
       COUNT(*) FILTER (WHERE score IS NULL) AS counties_unknown
FROM (
    SELECT state, date_updated, county_fips,
           MAX(CASE covid_19_community_level WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2
                                             WHEN 'High' THEN 3 END) AS score
    FROM int_county_with_demographics
    GROUP BY state, date_updated, county_fips
) per_county
GROUP BY state, date_updated
