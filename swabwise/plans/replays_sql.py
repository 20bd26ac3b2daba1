"""DuckDB reference SQL for the final output of the `replays` streams, computed over full tables."""

from swabwise.plans.inputs_sql import (
    CASES,
    FEATURES,
    PARSED_LINES,
    PREDICTIONS,
    SYMPTOMS,
    LATEST_UPDATES,
    encode_cases_sql,
    render_per_column,
)

LOADED_CASES = f"""
WITH {PARSED_LINES}
SELECT file_name, record_ref, label, {FEATURES} FROM ({encode_cases_sql("parsed_lines")})
"""

GROUP_INSIGHTS = f"""
WITH {CASES}
SELECT age_60_above, known_contact, corona, count(*) AS cases,
    {render_per_column(SYMPTOMS, "avg({0}) AS avg_{0}")}, max(reported_at) AS last_reported_at
FROM cases GROUP BY ALL
"""

CASE_STATUSES = f"""
WITH {LATEST_UPDATES}
SELECT w.case_id, update_id,
    CASE WHEN r.case_id IS NULL THEN 'new'
         WHEN r.corona IN ('positive', 'negative') THEN r.corona
         ELSE 'undecided' END AS earlier_status,
    CASE WHEN withdrawn THEN 'withdrawn'
         WHEN w.corona IN ('positive', 'negative') THEN w.corona
         ELSE 'undecided' END AS status
FROM winners w LEFT JOIN case_records r ON r.case_id = w.case_id
"""

HOURLY_REQUESTS = """
SELECT date_trunc('hour', coalesce(submitted_at, received_at)) AS hour_start, count(*) AS requests,
    count(*) FILTER (cough OR fever OR sore_throat OR shortness_of_breath OR headache)
        AS with_symptoms,
    count(*) FILTER (age_60) AS age_60,
    count(*) FILTER (contact = 'Contact with confirmed') AS confirmed_contact
FROM (SELECT DISTINCT * FROM score_requests) GROUP BY 1
"""

DAILY_ACCURACY = f"""
WITH {PREDICTIONS}
SELECT model_name, reported_at::DATE AS result_date, count(*) AS predictions,
    count(*) FILTER (says = label) AS correct,
    count(*) FILTER (says = 0 AND label = 1) AS missed,
    avg((says = label)::INT) AS accuracy
FROM predictions GROUP BY ALL
"""
