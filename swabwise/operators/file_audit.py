"""Data quality checks on source CSV files, run on their archive of one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import OUTCOME_CODES, equals_ignore_case_sql
from swabwise.functions.columns import alias_columns, explode_rows
from swabwise.functions.csv_lines import count_fields, extract_field, parse_line
from swabwise.schema import ANSWERS, CASE_FILE_FIELDS, OUTCOME

# Value of the result field that identifies a header line anywhere in a file.
_HEADER_MARKER = "Corona"

# Maps each line kind to the audit column that counts it.
_KIND_COLUMNS = {
    "blank": "blank",
    "header": "headers",
    "positive": "positives",
    "negative": "negatives",
    "dropped": "dropped",
}

# One bit flag per value type; a column's type is inferred from the bitwise OR of its flags.
_BOOLEAN, _INTEGER, _TEXT = 1, 2, 4


def classify_lines(lines: DataFrame) -> DataFrame:
    """Derive all audit columns in one pass, so that no line is parsed or read twice.

    `kind` is 'blank', 'header', 'positive', 'negative' or otherwise 'dropped'. A line is `ragged`
    if it is non-empty and does not have twelve fields. Only dropped lines keep their `line_text`;
    case lines get their SHA-256 hash as `digest`.
    """
    text, kind = F.col("line_text"), F.col("kind")
    kind_by_outcome = {
        _HEADER_MARKER: "header",
        **{outcome: outcome for outcome in OUTCOME_CODES},
    }
    # A map lookup references the field once, so a line is parsed once even if Spark inlines `kind`.
    kind_map = F.map_from_arrays(
        F.lit(list(kind_by_outcome)), F.lit(list(kind_by_outcome.values()))
    )
    mapped_kind = F.coalesce(
        F.try_element_at(kind_map, extract_field(text, OUTCOME)), F.lit("dropped")
    )
    return lines.withColumn(
        "kind", F.when(text == "", "blank").otherwise(mapped_kind)
    ).withColumns(
        {
            "ragged": (text != "") & (count_fields(text) != len(CASE_FILE_FIELDS)),
            "digest": F.when(kind.isin(*OUTCOME_CODES), F.unhex(F.sha2(text, 256))),
            "line_text": F.when(kind == "dropped", text),
        }
    )


def get_dropped_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that are neither a header nor a case."""
    return classified_lines.filter("kind = 'dropped'").select(
        "file_name", "line_no", "line_text"
    )


def summarize_line_counts(classified_lines: DataFrame) -> DataFrame:
    """Count lines by kind, ragged lines and duplicate cases for each file.

    `repeats` is a file's case count minus the distinct case lines first seen in that file. First
    occurrences are found by aggregation, so duplicates reduce to one row per task before the shuffle.
    """
    kind = F.col("kind")
    line_counts = classified_lines.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        *alias_columns(
            {column: F.count_if(kind == name) for name, column in _KIND_COLUMNS.items()}
        ),
        F.count_if("ragged").alias("ragged"),
    )
    first_seen_counts = (
        classified_lines.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("originals"))
    )
    return (
        line_counts.join(first_seen_counts, "file_name", "left")
        .withColumn("repeats", F.expr("positives + negatives - coalesce(originals, 0)"))
        .drop("originals")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each answer column, per file and across all files."""
    column_stats = explode_rows(
        {"column_name": answer, "filled": F.count(answer), "seen": F.bit_or(answer)}
        for answer in ANSWERS
    )
    per_file = (
        lines.select("file_name", parse_line(F.col("line_text")).alias("record"))
        .select("file_name", "record.*")
        .withColumns({answer: _type_flag(answer) for answer in ANSWERS})
        .groupBy("file_name")
        .agg(column_stats)
    )
    overall = per_file.groupBy("column_name").agg(
        _inferred_type_name(F.bit_or("seen")).alias("overall")
    )
    # `overall` is small enough to broadcast: one row per answer column, nine in total.
    return per_file.join(F.broadcast(overall), "column_name").select(
        "file_name",
        "column_name",
        "filled",
        _inferred_type_name(F.col("seen")).alias("inferred_type"),
        F.col("overall").alias("overall_type"),
    )


def _type_flag(field: str) -> Column:
    """Return the type flag of a field, or null if it is empty or belongs to a header."""
    return F.expr(rf"""CASE
            WHEN {OUTCOME} = '{_HEADER_MARKER}' THEN NULL
            WHEN {equals_ignore_case_sql(field, "true")} OR {equals_ignore_case_sql(field, "false")} THEN {_BOOLEAN}
            WHEN {field} RLIKE r'\A[+-]?[0-9]+\z' THEN {_INTEGER}
            WHEN {field} != '' THEN {_TEXT}
        END""")


def _inferred_type_name(type_flags: Column) -> Column:
    return (
        F.when(type_flags == _BOOLEAN, "boolean")
        .when(type_flags == _INTEGER, "integer")
        .otherwise("string")
    )
