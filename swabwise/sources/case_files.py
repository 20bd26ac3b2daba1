"""Readers and writers for the CSV case files delivered by test sites.

Every field is read as a string. Schema inference would cost a second pass, and one malformed value
would turn a boolean column into a string column from one delivery to the next.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from swabwise.functions.csv_lines import CSV_OPTIONS, extract_file_name
from swabwise.schema import (
    CASE_FILE_SCHEMA,
    CASE_FILE_FIELDS,
    CASE_FILE_HEADER,
    OUTCOME,
)
from swabwise.sources import folders
from swabwise.sources.exports import read_exports, stream_exports
from swabwise.sources.tables import STREAM_SOURCE_OPTIONS

# Subfolder with the original names of restored files. File readers skip it due to the underscore.
NAME_INDEX = "_index"

_PARTS_COLUMN = "delivery"

# An archived line is one record even if it contains a line feed, so restored files escape line
# feeds with the DLE (data link escape) character. Escapes are applied in order, undone in reverse.
_ESCAPES = (("\x10", "\x10e"), ("\n", "\x10n"))

# Every character that the CSV writer would quote or escape is set to the line feed, which no
# escaped line contains. The writer then copies lines verbatim but still adds a header to each part.
_VERBATIM_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment", "lineSep"), "\n"),
    "header": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Layout(Enum):
    """How CSV files are parsed into records and fields.

    LINES: one record per line, with any line ending and twelve positional fields.
    UNIX_LINES: like LINES, but only a line feed ends a line; carriage returns are data.
    RESTORED: UNIX_LINES restored from an archive, with embedded line feeds escaped.
    HEADER: fields are matched by name using each file's header; quoted fields may span lines.
    """

    LINES = "lines"
    UNIX_LINES = "unix-lines"
    RESTORED = "restored"
    HEADER = "header"


def read_case_files(
    spark: SparkSession, path: str, layout: Layout = Layout.LINES
) -> DataFrame:
    """Read a CSV file, or a folder recursively, returning `file_name` and the record fields.

    The fields are the twelve in the declared schema or, for HEADER, the union of all headers.
    """
    if layout is Layout.HEADER:
        return read_exports(spark, path)
    reader = spark.read.options(**_get_reader_options(layout))
    return _unescape_fields(
        _with_file_names(reader.csv(path, CASE_FILE_SCHEMA), path), layout
    )


def stream_case_files(
    spark: SparkSession, inbox: str, layout: Layout = Layout.LINES
) -> DataFrame:
    """Stream `file_name` and the twelve record fields from CSV files arriving under `inbox`."""
    if layout is Layout.HEADER:
        return stream_exports(spark, inbox, CASE_FILE_FIELDS)
    reader = spark.readStream.options(
        **_get_reader_options(layout) | STREAM_SOURCE_OPTIONS
    )
    return _unescape_fields(
        _with_file_names(reader.csv(inbox, CASE_FILE_SCHEMA), inbox), layout
    )


def export_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as RESTORED files without a shuffle, discarding their file names."""
    _build_verbatim_writer(lines.select("line_text")).csv(folder)


def restore_files(
    lines: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived lines as RESTORED files that are read back under their original names.

    Each file becomes a partition folder with one part file per task that holds its lines, so no
    line is shuffled. A file name may be invalid or too long as a folder name, so the output is
    partitioned by its digest, and NAME_INDEX maps digests back to names.
    """
    digest = F.sha2("file_name", 256).alias(_PARTS_COLUMN)
    lines_with_digest = lines.select(*partition_by, digest, "line_text")
    _build_verbatim_writer(lines_with_digest).partitionBy(
        *partition_by, _PARTS_COLUMN
    ).csv(folder)
    name_index = lines.select("file_name").distinct().select(digest, "file_name")
    name_index.write.parquet(f"{folder}/{NAME_INDEX}/names")


def _get_reader_options(layout: Layout) -> dict[str, str]:
    line_sep_option = (
        {"lineSep": "\n"} if layout in (Layout.UNIX_LINES, Layout.RESTORED) else {}
    )
    return {
        **CSV_OPTIONS,
        **line_sep_option,
        "header": "true",
        "recursiveFileLookup": "true",
    }


def _build_verbatim_writer(lines: DataFrame) -> DataFrameWriter:
    text = F.col("line_text")
    for char, escape_seq in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escape_seq))
    escaped = lines.withColumn(CASE_FILE_HEADER, text).drop("line_text")
    return escaped.write.options(**_VERBATIM_OPTIONS)


def _unescape_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Unescape every field of restored files except the outcome.

    An outcome containing an escape is not a conclusive result either way, and filters on the
    outcome must still be pushed down to the CSV parser.
    """
    if layout is not Layout.RESTORED:
        return records
    fields = {name: F.col(name) for name in CASE_FILE_FIELDS if name != OUTCOME}
    for char, escape_seq in reversed(_ESCAPES):
        fields = {
            name: F.replace(col, F.lit(escape_seq), F.lit(char))
            for name, col in fields.items()
        }
    return records.withColumns(fields)


def _with_file_names(records: DataFrame, folder: str) -> DataFrame:
    """Prepend each record's source `file_name`, using the original name for restored files."""
    spark = records.sparkSession
    path = F.col("_metadata.file_path")
    if not folders.exists(spark, f"{folder}/{NAME_INDEX}"):
        return records.select(
            extract_file_name(path).alias("file_name"), *CASE_FILE_FIELDS
        )
    index_reader = spark.read.schema(f"{_PARTS_COLUMN} string, file_name string")
    digest = F.substring_index(
        F.substring_index(path, f"/{_PARTS_COLUMN}=", -1), "/", 1
    )
    return (
        records.withColumns({"path": path, _PARTS_COLUMN: digest})
        .join(
            index_reader.parquet(f"{folder}/{NAME_INDEX}/names"), _PARTS_COLUMN, "left"
        )
        .select(
            F.coalesce("file_name", extract_file_name("path")).alias("file_name"),
            *CASE_FILE_FIELDS,
        )
    )
