-- States on either top-five list, once each.
SELECT DISTINCT state FROM top_states_by_cases_and_poverty
