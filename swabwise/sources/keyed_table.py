"""Upserts into plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swabwise.sources import folders
from swabwise.sources.small_frames import from_rows
from swabwise.sources.versions import find_current_version, new_version


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table with a unique, non-null `key`.

    Each version stores only its changed rows and a `layers` manifest listing the versions that
    make up the table: a base, followed by its change sets. An upsert therefore never rewrites the
    base. Change sets use tiered compaction: every `max_change_sets` in one tier are merged into
    one in the next. After n upserts there are O(log n) layers, and each row has been rewritten
    at most O(log n) times.
    """

    spark: SparkSession
    folder: str
    key: str
    schema: str
    max_change_sets: int = 8

    def __post_init__(self) -> None:
        if self.max_change_sets < 2:
            raise ValueError("it takes at least two change sets to fold them")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(df, on_top_of=[], upserts=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must contain at most one row per key."""
        layers = self.layers()
        if not layers:
            self.replace(df)
            return
        upserts = (
            int(folders.read_text(self.spark, f"{self.folder}/{layers[-1]}/upserts"))
            + 1
        )
        num_retained, counter = len(layers), upserts
        while counter % self.max_change_sets == 0:
            num_retained = max(1, num_retained - self.max_change_sets + 1)
            counter //= self.max_change_sets
        if layers[num_retained:]:
            df = self._overlay(self._newest(layers[num_retained:]), df)
        self._write(df, layers[:num_retained], upserts)

    def read(self) -> DataFrame:
        """Return a snapshot that later writes do not affect; empty before the first write."""
        layers = self.layers()
        if not layers:
            return from_rows(self.spark, [], self.schema)
        base = self._read(layers[0])
        return self._overlay(base, self._newest(layers[1:])) if layers[1:] else base

    def layers(self) -> list[str]:
        """Return the names of the versions in use, oldest first. All others may be expired."""
        version = find_current_version(self.spark, self.folder)
        return (
            folders.read_text(self.spark, f"{version}/layers").split()
            if version
            else []
        )

    def _newest(self, layers: Sequence[str]) -> DataFrame:
        if len(layers) == 1:
            return self._read(layers[0])
        layer_dfs = [
            self._read(layer).withColumn("_layer", F.lit(layer)) for layer in layers
        ]
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_layer"))
        )
        ranked = reduce(DataFrame.unionByName, layer_dfs).withColumn(
            "_place", row_number
        )
        return ranked.filter("_place = 1").drop("_layer", "_place")

    def _overlay(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = table.join(changes.select(self.key), self.key, "left_anti")
        return unchanged.select(*table.columns).unionByName(changes)

    def _read(self, layer: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{layer}/rows"
        )

    def _write(self, df: DataFrame, on_top_of: Sequence[str], upserts: int) -> None:
        with new_version(self.spark, self.folder) as version:
            df.write.parquet(f"{version}/rows")
            manifest = "\n".join([*on_top_of, basename(version)])
            folders.write_text(self.spark, f"{version}/layers", manifest)
            folders.write_text(self.spark, f"{version}/upserts", str(upserts))
