"""Common table expressions shared by the DuckDB reference queries."""

SYMPTOMS = "cough_symptoms, fever, sore_throat, shortness_of_breath, headache"
FEATURES = f"{SYMPTOMS}, age_60_above, sex, known_contact"
ANSWERS = f"{SYMPTOMS}, corona, age_60_above, sex, known_contact"


def render_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """Substitute each comma-separated column for `{0}` in `template` and join the results."""
    return separator.join(template.format(column) for column in columns.split(", "))


def encode_cases_sql(table: str) -> str:
    """Build SQL that filters `table` to conclusive results, encodes features and adds the label."""
    return f"""
    SELECT * REPLACE (
            {render_per_column(SYMPTOMS, "if(lower({0}) = 'true', 1, 0) AS {0}")},
            if(lower(age_60_above) = 'yes', 1, 0) AS age_60_above,
            if(lower(sex) = 'male', 1, 0) AS sex,
            CASE lower(known_contact)
                WHEN 'contact with confirmed' THEN 2 WHEN 'abroad' THEN 1 ELSE 0
            END AS known_contact),
        if(corona = 'positive', 1, 0) AS label
    FROM {table}
    WHERE corona IN ('positive', 'negative')"""


CASES = f"cases AS ({encode_cases_sql('case_records')})"

POSITIVES = "count(*) FILTER (label = 1)"
PREVALENCES = render_per_column(SYMPTOMS, "avg({0}) FILTER (label = 1) AS avg_{0}")

_FIELDS = f"record_ref, test_date, {ANSWERS}, remark".split(", ")

PARSED_LINES = f"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM case_file_lines),
parsed_lines AS (
    SELECT *, {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(_FIELDS, start=1))}
    FROM split_lines)"""

LATEST_UPDATES = """
winners AS (
    SELECT * FROM case_updates
    WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

ENCODED_REQUESTS = """
coded_requests AS (
    SELECT request_id, received_at,
        if(cough, 1, 0) AS cough_symptoms,
        if(fever, 1, 0) AS fever,
        if(sore_throat, 1, 0) AS sore_throat,
        if(shortness_of_breath, 1, 0) AS shortness_of_breath,
        if(headache, 1, 0) AS headache,
        if(age_60, 1, 0) AS age_60_above,
        if(sex = 'Male', 1, 0) AS sex,
        CASE contact WHEN 'Contact with confirmed' THEN 2 WHEN 'Abroad' THEN 1 ELSE 0 END
            AS known_contact
    FROM score_requests)"""

PREDICTIONS = f"""{CASES},
predictions AS (
    SELECT *, if(risk >= 0.5, 1, 0) AS says
    FROM triage_scores JOIN cases USING (case_id)
    WHERE risk BETWEEN 0 AND 1 AND NOT isnan(risk))"""
