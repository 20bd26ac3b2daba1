"""Column expressions for parsing individual lines of a raw CSV file.

Most lines contain no quotes and are split on commas. Only lines with quotes use the CSV parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swabwise.schema import CASE_FILE_SCHEMA, CASE_FILE_FIELDS

# Quotes are escaped by doubling, so the default escape characters (backslash and NUL) are literal.
# The parser fails on more than `maxColumns` fields, a limit that an unquoted remark could reach.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "262144",
}

# Matches a quoted field from its opening quote through its closing quote, if any.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'


def parse_line(line: Column) -> Column:
    """Parse a line into a struct of twelve fields, consistent with the CSV file reader."""
    # Unlike the file reader, `from_csv` treats U+FFFF as the end of the line.
    sanitized_line = F.replace(
        line, F.lit("\uffff"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return F.from_csv(sanitized_line, CASE_FILE_SCHEMA, CSV_OPTIONS)


def extract_field(line: Column, field_name: str) -> Column:
    """Extract a field as `parse_line` would, except that an empty field may be "", not null."""
    unquoted_field = F.get(F.split(line, ","), CASE_FILE_FIELDS.index(field_name))
    return F.when(line.contains('"'), parse_line(line)[field_name]).otherwise(
        unquoted_field
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    stripped_line = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return F.size(F.split(stripped_line, ","))


def extract_file_name(path: Column | str) -> Column:
    """Extract the decoded file name from a file URI reported by Spark."""
    return F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
