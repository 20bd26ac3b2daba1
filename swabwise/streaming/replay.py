"""Replay stored tables through a streaming job for backfills or testing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.sources import folders
from swabwise.sources.case_files import NAME_INDEX, restore_files


@dataclass(frozen=True)
class Replay:
    """Files staged under `folder` and moved to its inbox one batch (wave) at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_rows(cls, df: DataFrame, wave_col: Column, folder: str) -> "Replay":
        """Stage a DataFrame as Parquet files, partitioned into waves by `wave_col`."""
        replay = cls(df.sparkSession, folder)
        df.withColumn("wave", wave_col).write.partitionBy("wave").parquet(replay._held)
        if not folders.exists(replay.spark, f"{replay._held}/wave=0"):
            # Write an empty first wave so that the job still initializes its output.
            df.limit(0).write.parquet(f"{replay._held}/wave=0")
        return replay

    @classmethod
    def of_case_files(cls, lines: DataFrame, num_waves: int, folder: str) -> "Replay":
        """Stage archived lines as CSV files, hash-partitioned into waves by file name."""
        replay = cls(lines.sparkSession, folder)
        wave_col = F.pmod(F.xxhash64("file_name"), F.lit(num_waves))
        restore_files(
            lines.withColumn("wave", wave_col), replay._held, partition_by=["wave"]
        )
        folders.move_path(
            replay.spark, f"{replay._held}/{NAME_INDEX}", f"{replay.inbox}/{NAME_INDEX}"
        )
        return replay

    def __post_init__(self) -> None:
        folders.make_folder(self.spark, self.inbox)

    @property
    def inbox(self) -> str:
        """The input directory for the streaming job."""
        return f"{self.folder}/inbox"

    def deliver(self, wave: int) -> None:
        """Move the staged files of one wave, if any, into the inbox."""
        staged_dir = f"{self._held}/wave={wave}"
        if folders.exists(self.spark, staged_dir):
            folders.move_path(self.spark, staged_dir, f"{self.inbox}/wave-{wave}")

    @property
    def _held(self) -> str:
        return f"{self.folder}/held"


@dataclass(frozen=True)
class Timeline:
    """A date range split into waves of equal duration."""

    first_day: int
    days: int
    waves: int

    @classmethod
    def spanning(cls, df: DataFrame, timestamp_col: str, num_waves: int) -> "Timeline":
        """Build a timeline from the earliest to the latest date in `timestamp_col`."""
        first_day, last_day = df.agg(
            F.min(_epoch_day(timestamp_col)), F.max(_epoch_day(timestamp_col))
        ).first()
        return (
            cls(0, 1, num_waves)
            if first_day is None
            else cls(first_day, last_day - first_day + 1, num_waves)
        )

    def wave_of(self, timestamp_col: str) -> Column:
        """Return a timestamp's zero-based wave index, clamped to the timeline. Null maps to 0."""
        wave_col = F.floor(
            (_epoch_day(timestamp_col) - self.first_day) * self.waves / self.days
        )
        return F.least(F.greatest(wave_col, F.lit(0)), F.lit(self.waves - 1))


def _epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(F.col(timestamp_col).cast("date"))
