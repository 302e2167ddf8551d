-- States offered by the county report's selector.
SELECT DISTINCT state FROM county_year_summary WHERE state IS NOT NULL
