"""Score symptom form requests with a saved forest or network model."""

from pyspark.sql import SparkSession

from swabwise.functions.coding import FORM_CHOICE_CODES
from swabwise.functions.verdicts import ADVICE_TEMPLATES
from swabwise.models.scoring import answer_requests
from swabwise.models.store import (
    UntrainedModelError,
    load_model,
    load_risk_table,
    load_training_case_count,
)
from swabwise.schema import CHECKBOX_TO_FEATURE, columns_to_ddl
from swabwise.sources.small_frames import from_rows
from swabwise.sources.tables import read_table_at
from swabwise.sources.versions import require_current_version, publish_version

_FORM_REQUEST_SCHEMA = f"request_id bigint, {columns_to_ddl(CHECKBOX_TO_FEATURE, 'boolean')}, sex string, contact string"


def score_requests(
    spark: SparkSession, model_dir: str, request_dir: str, output_dir: str
) -> None:
    """Score each request once with the saved model and replace the `answers` table."""
    requests = read_table_at(spark, request_dir, "score_requests")
    answers = answer_requests(requests, load_model(spark, model_dir).risk_table(spark))
    publish_version(spark, output_dir, answers=answers)


def ask(
    spark: SparkSession,
    model_dir: str,
    *,
    cough: bool = False,
    fever: bool = False,
    sore_throat: bool = False,
    shortness_of_breath: bool = False,
    headache: bool = False,
    age_60: bool = False,
    sex: str = "Other",
    contact: str = "Other",
) -> str:
    """Return the saved model's verdict for a single form. Raise if the model is untrained."""
    for field, choice in (("sex", sex), ("contact", contact)):
        if choice not in FORM_CHOICE_CODES[field]:
            raise ValueError(
                f"{field} must be one of {list(FORM_CHOICE_CODES[field])}, not {choice!r}"
            )
    request_row = (
        0,
        cough,
        fever,
        sore_throat,
        shortness_of_breath,
        headache,
        age_60,
        sex,
        contact,
    )
    version = require_current_version(spark, model_dir)
    if not load_training_case_count(spark, version):
        raise UntrainedModelError(f"the model in {version} learnt from no case")
    risk_table = load_risk_table(spark, version)
    return answer_requests(
        from_rows(spark, [request_row], _FORM_REQUEST_SCHEMA),
        risk_table,
        ADVICE_TEMPLATES,
    ).first()["verdict"]
