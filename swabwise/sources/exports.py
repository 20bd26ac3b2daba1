"""Readers for user-supplied CSV exports, where each file's header defines its columns.

All files are parsed by position in one scan, however many layouts they have. Quoted fields may span
lines, so each file is read by a single task that sees the header as the file's first row. The task
then aligns the file's columns to the output schema, without a shuffle or a join.
"""

import csv
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from swabwise.functions.columns import get_reserved_column_aliases
from swabwise.functions.csv_lines import CSV_OPTIONS, extract_file_name
from swabwise.schema import ANSWERS, columns_to_ddl
from swabwise.sources.tables import STREAM_SOURCE_OPTIONS

# Pickle this module by value so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LAYOUTS = 10_000


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name` and the union of all columns under `path`, as strings with lowercase names.

    A value is null if it is empty or its file lacks the column. A header that is missing one of the
    nine answer columns or has duplicate names raises an error. Unnamed columns are dropped.
    """
    headers = _read_distinct_headers(spark, path)
    extra_columns = sorted(
        {name for header in headers for name in header} - {*ANSWERS, ""}
    )
    return _read_by_header(
        spark.read, path, [*ANSWERS, *extra_columns], max(map(len, headers), default=1)
    )


def stream_exports(
    spark: SparkSession, inbox: str, columns: Sequence[str], max_columns: int = 100
) -> DataFrame:
    """Stream `file_name` and the given lowercase `columns` from exports arriving under `inbox`.

    The stream fails on a file that `read_exports` would reject or that exceeds `max_columns`.
    """
    return _read_by_header(
        spark.readStream.options(**STREAM_SOURCE_OPTIONS), inbox, columns, max_columns
    )


def _parse_column_names(header: Iterable[str | None], path: str) -> list[str]:
    names = [(name or "").strip('\ufeff" \t').lower() for name in header]
    if missing := [column for column in ANSWERS if column not in names]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    if duplicates := sorted({name for name in names if name and names.count(name) > 1}):
        raise ValueError(f"the header of {path} repeats {', '.join(duplicates)}")
    return names


def _read_distinct_headers(spark: SparkSession, path: str) -> list[list[str]]:
    """Return the column names of each distinct header, scanning the files as unparsed text."""
    lines = spark.read.text(path, recursiveFileLookup=True).where(F.trim("value") != "")
    headers = (
        lines.where(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "place").alias("header"))
        .groupBy("header")
        .agg(F.min("file_path"))
        .limit(MAX_LAYOUTS + 1)
        .collect()
    )
    if len(headers) > MAX_LAYOUTS:
        raise ValueError(
            f"the files of {path} have more than {MAX_LAYOUTS} different headers"
        )
    return [
        _parse_column_names(next(csv.reader([header])), file)
        for header, file in headers
    ]


def _read_by_header(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Sequence[str],
    max_columns: int,
) -> DataFrame:
    fields = [f"field{index}" for index in range(max_columns + 1)]
    output_columns = ["path", *(f"column{index}" for index in range(len(columns)))]

    def align_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, field_by_name = None, {}
        for file, batch in _split_batches_by_file(batches):
            if file != current_file:
                header = _parse_column_names(
                    (batch[field][0].as_py() for field in fields), file
                )
                if header[max_columns]:
                    raise ValueError(f"{file} has more than {max_columns} columns")
                current_file, field_by_name, batch = (
                    file,
                    dict(zip(header, fields)),
                    batch[1:],
                )
            nulls = pa.nulls(len(batch), batch["path"].type)
            values = [
                batch[field_by_name[name]] if name in field_by_name else nulls
                for name in columns
            ]
            yield pa.record_batch([batch["path"], *values], names=output_columns)

    records = (
        reader.options(**CSV_OPTIONS, multiLine="true", recursiveFileLookup="true")
        .csv(path, columns_to_ddl(fields, "string"))
        .select(F.col("_metadata.file_path").alias("path"), *fields)
        .mapInArrow(align_columns, columns_to_ddl(output_columns, "string"))
        .withColumn("path", extract_file_name("path"))
    )
    aliases = get_reserved_column_aliases(columns, ["file_name"])
    return records.toDF("file_name", *[aliases.get(name, name) for name in columns])


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        ends = runs.run_ends.to_pylist()
        for file, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield file, batch[start:end]
