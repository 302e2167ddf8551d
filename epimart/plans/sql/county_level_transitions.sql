-- Per state and report date: counties whose level score rose, fell, stayed, or came first.
SELECT state, date_updated,
       COUNT(*) FILTER (WHERE score > previous) AS counties_up,
       COUNT(*) FILTER (WHERE score < previous) AS counties_down,
       COUNT(*) FILTER (WHERE score = previous) AS counties_same,
       COUNT(*) FILTER (WHERE previous IS NULL) AS counties_first
FROM (
    SELECT state, date_updated, score,
           lag(score) OVER (PARTITION BY county_fips ORDER BY date_updated) AS previous
    FROM (
        SELECT county_fips, date_updated, MAX(state) AS state,
               MAX(community_level_score) AS score
        FROM mart_geographic_analysis
        WHERE community_level_score IS NOT NULL
        GROUP BY county_fips, date_updated
    ) per_report
) steps
GROUP BY state, date_updated
