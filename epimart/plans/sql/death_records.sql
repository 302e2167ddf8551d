-- One row per record of every page fetch, with its page and fetch time.
SELECT page_offset, fetched_at, r.*
FROM (
    SELECT p.page_offset, p.fetched_at,
        unnest(from_json(p.body, '[{"data_as_of": "VARCHAR", "start_date": "VARCHAR",
        "end_date": "VARCHAR", "group": "VARCHAR", "year": "VARCHAR", "month": "VARCHAR",
        "mmwr_week": "VARCHAR", "week_ending_date": "VARCHAR", "state": "VARCHAR",
        "covid_19_deaths": "VARCHAR", "total_deaths": "VARCHAR",
        "percent_of_expected_deaths": "VARCHAR", "pneumonia_deaths": "VARCHAR",
        "pneumonia_and_covid_19_deaths": "VARCHAR", "influenza_deaths": "VARCHAR",
        "pneumonia_influenza_or_covid": "VARCHAR", "footnote": "VARCHAR"}]')) AS r
    FROM death_pages p
) t
