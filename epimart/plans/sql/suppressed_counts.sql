-- Staged weekly rows with no usable COVID death count, and all staged rows.
SELECT COUNT(*) FILTER (WHERE covid_19_deaths IS NULL) AS suppressed_rows, COUNT(*) AS staged_rows
FROM stg_covid_deaths
