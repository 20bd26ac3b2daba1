"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from swabwise.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df

_SYLLABLES = "ka lo mi ren tu vas del po shi nar ek zu fé ör ny".split()

# The operators' internal column names, plus two names that need quoting.
_INTERNAL_COLUMN_NAMES = (
    "row doc twin count salt key digest draw slice rank words lines spans start result found node "
    "claims keeper matches fraction stratum items label a.b x`y"
).split()


def random_text(seed, num_words):
    """Generate random text whose word n-grams are unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_changes):
    """Replace `num_changes` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_texts_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) rows; trailing fields are optional."""
    return make_df(spark, SCHEMAS["documents"], rows).repartition(num_partitions)


def make_edge_case_rows():
    """Return (doc_id, text, lang, source) rows with nulls, empty and huge texts, and duplicates."""
    multiline_text = "\n".join(random_text(f"story {line}", 12) for line in range(6))
    return [
        (1, multiline_text, "aa", "web"),
        (1, multiline_text, "aa", "web"),
        (2, multiline_text, None, None),
        (3, None, "aa", "web"),
        (4, "", "bb", None),
        (5, " \t\n\n\n\x0b\x0c\r\n ", "bb", "books"),
        (6, random_text("first under six", 40), "aa", "books"),
        (6, random_text("second under six", 40), "bb", "books"),
        (-7, random_text("very long", 60_000), "aa", "web"),
        (8, "x" * 300_000, "bb", "ünï"),
        (9, "12345 ?! \x00 \U0001f642", "bb", ""),
        (2**62, "ÉCOLE ouverte", "aa", "web"),
        (None, multiline_text, "aa", "web"),
        (None, random_text("without an id", 30), None, "web"),
        (None, None, None, None),
    ]


def with_clashing_columns(docs, *output_columns):
    """Add columns that collide with the operators' internal and (uppercased) output columns."""
    names = [*_INTERNAL_COLUMN_NAMES, *(name.upper() for name in output_columns)]
    tags = F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    return docs.select("*", tags, *[F.lit("mine").alias(name) for name in names])


def assert_columns_preserved(rows, *output_columns):
    """Assert that collected rows keep the caller's columns and have each output column once."""
    assert rows
    for row in rows:
        name_counts = Counter(name.lower() for name in row.__fields__)
        assert max(name_counts.values()) == 1
        assert all(
            row[name] == "mine" for name in _INTERNAL_COLUMN_NAMES
        ) and row.tags == {"k": 1}
        assert all(row[name] != "mine" for name in output_columns)


def count_values(rows, *columns):
    """Count collected rows by their values in `columns`."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables as Parquet files; omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
