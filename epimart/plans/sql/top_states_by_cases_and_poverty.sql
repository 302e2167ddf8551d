-- Top five states by mean case rate and by mean poverty share (no Puerto Rico, both means).
SELECT measure, rank, state, value
FROM (
    SELECT 'cases' AS measure, state, avg_cases_per_100k AS value,
           row_number() OVER (ORDER BY avg_cases_per_100k DESC NULLS LAST, state) AS rank
    FROM poverty_vs_cases
    WHERE state <> 'Puerto Rico' AND avg_poverty_pct IS NOT NULL AND avg_cases_per_100k IS NOT NULL
    UNION ALL
    SELECT 'poverty' AS measure, state, avg_poverty_pct AS value,
           row_number() OVER (ORDER BY avg_poverty_pct DESC NULLS LAST, state) AS rank
    FROM poverty_vs_cases
    WHERE state <> 'Puerto Rico' AND avg_poverty_pct IS NOT NULL AND avg_cases_per_100k IS NOT NULL
) ranked
WHERE rank <= 5
