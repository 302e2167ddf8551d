-- Death places that match no census state name.
SELECT d.state, COUNT(*) AS weeks
FROM int_deaths_by_state d
WHERE NOT EXISTS (SELECT 1 FROM state_census s WHERE s.state_name = d.state)
GROUP BY d.state
