-- For every year, the fifteen states with the highest mean vulnerability index.
SELECT year, row_number() OVER (PARTITION BY year ORDER BY avg_vulnerability DESC NULLS LAST, state) AS rank,
       state, avg_vulnerability, avg_socioeconomic_impact, vulnerability_tier
FROM state_year_vulnerability
QUALIFY row_number() OVER (PARTITION BY year ORDER BY avg_vulnerability DESC NULLS LAST, state) <= 15
