-- County codes with no census row, and their staged rows.
SELECT c.county_fips, COUNT(*) AS rows
FROM stg_county_covid c
WHERE NOT EXISTS (SELECT 1 FROM stg_census d WHERE d.state_fips || d.county = c.county_fips)
GROUP BY c.county_fips
