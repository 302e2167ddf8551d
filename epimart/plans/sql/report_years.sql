-- Years offered by each report's selector.
SELECT DISTINCT 'overview' AS report, year FROM state_year_overview WHERE year IS NOT NULL
UNION ALL
SELECT DISTINCT 'geographic' AS report, year FROM county_year_summary WHERE year IS NOT NULL
UNION ALL
SELECT DISTINCT 'vulnerability' AS report, year FROM state_year_vulnerability WHERE year IS NOT NULL
