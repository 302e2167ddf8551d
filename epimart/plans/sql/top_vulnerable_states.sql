-- The 2021 fifteen states with the highest mean vulnerability index.
SELECT row_number() OVER (ORDER BY avg_vulnerability DESC NULLS LAST, state) AS rank,
       state, avg_elderly_pct, avg_poverty_pct, avg_vulnerability, avg_socioeconomic_impact,
       vulnerability_tier
FROM state_year_vulnerability
WHERE year = 2021
QUALIFY row_number() OVER (ORDER BY avg_vulnerability DESC NULLS LAST, state) <= 15
