"""Test helpers for building small tables, running SQL on them, and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from swabwise.schema import FEATURES, CHECKBOX_TO_FEATURE, TABLE_SCHEMAS

NOON = datetime(2023, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl, rows):
    """Build an Arrow table from dicts or tuples. Missing fields are null."""
    fields = [field.split() for field in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl, rows):
    """Build a DataFrame. `ddl` is either a DDL schema or the name of an input table."""
    ddl = TABLE_SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_counts_df(spark, counts):
    """Build case counts from (codes, label, cases) tuples. Features not in `codes` default to 0."""
    ddl = ", ".join(
        [*(f"{feature} int" for feature in FEATURES), "label int", "cases bigint"]
    )
    rows = [
        {**dict.fromkeys(FEATURES, 0), **codes, "label": label, "cases": case_count}
        for codes, label, case_count in counts
    ]
    return make_df(spark, ddl, rows)


def write_rows(path, table, rows):
    """Write rows of an input table to one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), path)
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to `data_dir`. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(f"{data_dir}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def make_record(case_id, corona="negative", **overrides):
    """Build a case record row."""
    return {"case_id": case_id, "corona": corona, "reported_at": NOON, **overrides}


def update(update_id, case_id, changed_at, corona="negative", **overrides):
    """Build a case update row."""
    ids = {"update_id": update_id, "case_id": case_id}
    return {
        **ids,
        "changed_at": changed_at,
        "received_at": NOON,
        "corona": corona,
        **overrides,
    }


def make_request(request_id, **overrides):
    """Build a scoring request row with all checkboxes unchecked by default."""
    checkboxes = dict.fromkeys(CHECKBOX_TO_FEATURE, False)
    return {"request_id": request_id, "received_at": NOON, **checkboxes, **overrides}


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(row) for row in rows), key=_nulls_first_key)


def collect_by_key(df, *key_cols):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_tables_equal(actual, expected):
    """Assert equal column names, types and rows, ignoring row order.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _sorted_rows(table):
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == "double"
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: _nulls_first_key([row[i] for i in sort_indices])
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _values_equal(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
