"""Helpers for passing input rows through an operator, regardless of their IDs or extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc", "twin"]
NULL_ID_SENTINEL = 2**63 - 1

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def nest_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so `extra_cols` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()]
    )


def nest_with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest the input columns and add `DOC_KEY_COLUMNS`, a sortable key of two non-null longs.

    `doc` is the doc_id, with null encoded to sort last. `twin` is a hash that distinguishes different
    texts with the same ID. Rows with the same ID and text are duplicates of one document.
    """
    doc_id = F.col("doc_id").cast("long")
    return nest_columns(
        docs,
        doc=F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)),
        twin=F.xxhash64("text", doc_id.isNull()),
    )


def decode_doc_id(encoded_id: Column) -> Column:
    """Convert a `doc` key value back to its doc_id, mapping the sentinel to null."""
    # `nullif` is equivalent, but prevents nested column pruning on the underlying `row` struct.
    return F.when(encoded_id != NULL_ID_SENTINEL, encoded_id)


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `result_cols` replaces a same-named column or is appended."""
    columns = {
        name: F.col("row").getField(name) for name in rows.schema["row"].dataType.names
    }
    retained_cols = {
        name: column
        for name, column in columns.items()
        if name in result_cols or name.lower() not in result_cols
    }
    return rows.select(
        *[column.alias(name) for name, column in (retained_cols | result_cols).items()]
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
