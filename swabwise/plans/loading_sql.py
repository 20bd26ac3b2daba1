"""DuckDB reference SQL for the queries in `loading`."""

from swabwise.plans.inputs_sql import (
    ANSWERS,
    CASES,
    ENCODED_REQUESTS,
    FEATURES,
    PARSED_LINES,
    SYMPTOMS,
    LATEST_UPDATES,
    encode_cases_sql,
    render_per_column,
)

_VALUE_CODES = f"""
spellings (column_name, word, code) AS (VALUES
    {render_per_column(SYMPTOMS, "('{0}', 'true', 1), ('{0}', 'false', 0)")},
    ('age_60_above', 'yes', 1), ('age_60_above', 'no', 0), ('sex', 'male', 1), ('sex', 'female', 0),
    ('known_contact', 'contact with confirmed', 2), ('known_contact', 'abroad', 1),
    ('known_contact', 'other', 0), ('corona', 'positive', 1), ('corona', 'negative', 0))"""

_ANSWER_TEMPLATE = (
    "SELECT site_id, corona, '{0}' AS column_name, {0} AS raw_value FROM case_records"
)

_RAW_ANSWERS = f"""{_VALUE_CODES},
raw_answers AS (
    SELECT a.*, s.code
    FROM ({render_per_column(ANSWERS, _ANSWER_TEMPLATE, " UNION ALL ")}) a
    LEFT JOIN spellings s ON s.column_name = a.column_name
        AND s.word = if(a.column_name = 'corona', raw_value, lower(raw_value)))"""

_UPDATED_CASES = f"""{LATEST_UPDATES},
updated AS (
    SELECT case_id, update_id, {ANSWERS} FROM winners WHERE withdrawn IS NOT TRUE
    UNION ALL
    SELECT case_id, NULL, {ANSWERS} FROM case_records ANTI JOIN winners USING (case_id)),
updated_cases AS ({encode_cases_sql("updated")})"""

LOADED_CASES = f"""
WITH {PARSED_LINES}
SELECT file_name, record_ref, test_date, corona, label, {FEATURES}, remark
FROM ({encode_cases_sql("parsed_lines")})
"""

_FIELD_TEMPLATE = """
    SELECT file_name, '{0}' AS column_name, if(corona = 'Corona', NULL, {0}) AS text
    FROM parsed_lines"""

_INFERRED_TYPE = """
    CASE WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
         WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
         ELSE 'string' END"""

FILE_TYPES = f"""
WITH {PARSED_LINES},
texts AS ({render_per_column(ANSWERS, _FIELD_TEMPLATE, " UNION ALL ")}),
overall AS (SELECT column_name, {_INFERRED_TYPE} AS overall_type FROM texts GROUP BY 1)
SELECT file_name, column_name, count(text) AS filled, {_INFERRED_TYPE} AS inferred_type, overall_type
FROM texts JOIN overall USING (column_name)
GROUP BY file_name, column_name, overall_type
"""

LINE_COUNTS = f"""
WITH {PARSED_LINES}
SELECT file_name,
    count(*) AS total_lines,
    count(*) FILTER (line_text = '') AS blank,
    count(*) FILTER (corona = 'Corona') AS headers,
    count(*) FILTER (corona = 'positive') AS positives,
    count(*) FILTER (corona = 'negative') AS negatives,
    total_lines - blank - headers - positives - negatives AS dropped,
    count(*) FILTER (line_text <> '' AND len(fields) <> 12) AS ragged,
    count(*) FILTER (corona IN ('positive', 'negative') AND line_id > first_id) AS repeats
FROM (SELECT *, min(line_id) OVER (PARTITION BY line_text) AS first_id FROM parsed_lines)
GROUP BY file_name
"""

ENCODED_CASES = f"""
WITH {CASES}
SELECT case_id, person_id, site_id, test_date, reported_at, corona, label, {FEATURES}, remark
FROM cases
"""

FIRST_CASES = f"""
WITH {CASES}
SELECT case_id, corona, label, {FEATURES} FROM cases ORDER BY case_id LIMIT 5
"""

HIGH_RISK_CASES = f"""
WITH {CASES}
SELECT case_id, site_id, test_date, label, {SYMPTOMS}, sex, known_contact
FROM cases WHERE age_60_above = 1
"""

RAW_VALUE_COUNTS = f"""
WITH {_RAW_ANSWERS}
SELECT column_name, raw_value, count(*) AS records, max(code) IS NOT NULL AS recognised,
    coalesce(max(code), if(column_name = 'corona', NULL, 0)) AS code
FROM raw_answers GROUP BY column_name, raw_value
"""

UNKNOWN_RATES = f"""
WITH {_RAW_ANSWERS}
SELECT site_id, column_name AS feature, count(*) AS cases,
    count(*) FILTER (coalesce(raw_value, '') = '') AS missing,
    count(*) FILTER (raw_value <> '' AND code IS NULL) AS unreadable,
    (missing + unreadable) / cases AS unknown_share
FROM raw_answers WHERE corona IN ('positive', 'negative') AND column_name <> 'corona'
GROUP BY site_id, column_name
"""

UNKNOWN_OUTCOMES = f"""
WITH {_RAW_ANSWERS}
SELECT column_name AS feature,
    count(*) FILTER (code IS NULL) AS unknown_cases,
    avg((corona = 'positive')::INT) FILTER (code IS NULL) AS unknown_rate,
    count(*) FILTER (code = 0) AS zero_cases,
    avg((corona = 'positive')::INT) FILTER (code = 0) AS zero_rate,
    unknown_rate / nullif(zero_rate, 0) AS rate_ratio
FROM raw_answers WHERE corona IN ('positive', 'negative') AND column_name <> 'corona'
GROUP BY column_name
"""

REQUEST_FEATURES = f"""
WITH {ENCODED_REQUESTS}
SELECT request_id, {render_per_column(FEATURES, "{0}::DOUBLE AS {0}")} FROM coded_requests
"""

_CHECKBOXES = "cough, fever, sore_throat, shortness_of_breath, headache, age_60"

INVALID_REQUESTS = f"""
SELECT DISTINCT request_id,
    concat_ws(',', {render_per_column(_CHECKBOXES, "if({0} IS NULL, '{0}', NULL)")},
        if(sex NOT IN ('Male', 'Female', 'Other'), 'sex', NULL),
        if(contact NOT IN ('Other', 'Abroad', 'Contact with confirmed'), 'contact', NULL)
    ) AS bad_fields,
    (lower(sex) = 'male' AND sex <> 'Male'
        OR lower(contact) IN ('abroad', 'contact with confirmed')
            AND contact NOT IN ('Abroad', 'Contact with confirmed')) IS TRUE AS case_matters
FROM score_requests WHERE bad_fields <> ''
"""

UPDATED_CASES = f"""
WITH {_UPDATED_CASES}
SELECT case_id, update_id, label, {FEATURES} FROM updated_cases
"""

COUNT_DELTAS = f"""
WITH {CASES}, {_UPDATED_CASES}
SELECT age_60_above, known_contact, corona,
    count(b.label) AS cases_before,
    count(*) FILTER (b.label IS NULL) AS entered,
    count(*) FILTER (a.label IS NULL) AS departed,
    count(a.label) AS cases_after
FROM cases b FULL JOIN updated_cases a USING (case_id, age_60_above, known_contact, corona)
GROUP BY 1, 2, 3
"""
