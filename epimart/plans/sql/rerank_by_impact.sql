-- The same fifteen states ranked by socioeconomic impact.
SELECT row_number() OVER (ORDER BY avg_socioeconomic_impact DESC NULLS LAST, state) AS impact_rank,
       state, avg_socioeconomic_impact, avg_vulnerability
FROM top_vulnerable_states
