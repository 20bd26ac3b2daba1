"""Column names and declared schemas of everything the library reads."""

from collections.abc import Iterable

SYMPTOMS = ("cough_symptoms", "fever", "sore_throat", "shortness_of_breath", "headache")
FEATURES = (*SYMPTOMS, "age_60_above", "sex", "known_contact")
FEATURES_WITHOUT_SEX = tuple(feature for feature in FEATURES if feature != "sex")

# The laboratory result column, and the nine answer columns in record order.
OUTCOME = "corona"
ANSWERS = (*SYMPTOMS, OUTCOME, "age_60_above", "sex", "known_contact")

# Maps each checkbox on the symptom form to its feature column.
CHECKBOX_TO_FEATURE = {
    "cough": "cough_symptoms",
    "fever": "fever",
    "sore_throat": "sore_throat",
    "shortness_of_breath": "shortness_of_breath",
    "headache": "headache",
    "age_60": "age_60_above",
}

# The header of a delivered CSV file. Fields are matched by position, not by name.
CASE_FILE_HEADER = (
    "Record_ref,Test_date,Cough_symptoms,Fever,Sore_throat,Shortness_of_breath,Headache,"
    "Corona,Age_60_above,Sex,Known_contact,Remark"
)
CASE_FILE_FIELDS = tuple(CASE_FILE_HEADER.lower().split(","))


def columns_to_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL fragment that gives every column the same type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


CASE_FILE_SCHEMA = columns_to_ddl(CASE_FILE_FIELDS, "string")

TABLE_SCHEMAS = {
    "case_records": (
        "case_id bigint, person_id bigint, site_id bigint, test_date date, "
        f"reported_at timestamp_ntz, {columns_to_ddl(ANSWERS, 'string')}, remark string"
    ),
    "case_file_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "case_updates": (
        "update_id bigint, case_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"withdrawn boolean, {columns_to_ddl(ANSWERS, 'string')}"
    ),
    "score_requests": (
        "request_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
        f"{columns_to_ddl(CHECKBOX_TO_FEATURE, 'boolean')}, sex string, contact string"
    ),
    "triage_scores": (
        "score_id bigint, case_id bigint, model_name string, scored_at timestamp_ntz, risk double"
    ),
    "test_sites": "site_id bigint, site_name string, district string",
}
