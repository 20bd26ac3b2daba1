"""Stored output survives reruns and failures, and intermediate files use shared storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from swabwise.sources.folders import staging_folder, create_work_folder, write_text
from swabwise.sources.keyed_table import KeyedTable
from swabwise.sources.small_frames import materialize
from swabwise.sources.versions import (
    require_current_version,
    new_version,
    publish_version,
    read_current,
)
from tests.support import make_df, collect_tuples

KEY_VALUE_SCHEMA = "id bigint, value string"


def make_failing_df(spark):
    value = F.when(F.col("id") < 2, "new").otherwise(F.raise_error("stopped midway"))
    return spark.range(3).withColumn("value", value)


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publish_version(spark, str(tmp_path), numbers=spark.range(3))
    previous_df = read_current(spark, str(tmp_path), "numbers")
    publish_version(spark, str(tmp_path), numbers=spark.range(2))
    assert read_current(spark, str(tmp_path), "numbers").count() == 2
    assert previous_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_version_numbering_continues_after_old_versions_expire(spark, tmp_path):
    for name in ("v00000099", "v00000007", "v00000100", "various"):
        (tmp_path / name).mkdir()
    publish_version(spark, str(tmp_path), numbers=spark.range(1))
    assert require_current_version(spark, str(tmp_path)) == f"{tmp_path}/v00000101"


@pytest.mark.parametrize("pointer", ["", "v0000", "v00000003"])
def test_truncated_or_uncommitted_pointer_resolves_to_current_version(
    spark, tmp_path, pointer
):
    for _ in range(2):
        with new_version(spark, str(tmp_path)) as version:
            pass
    write_text(spark, f"{tmp_path}/_NEWEST", pointer, overwrite=True)
    assert require_current_version(spark, str(tmp_path)) == version


def test_failed_publish_does_not_change_current_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path), "numbers")
    publish_version(spark, str(tmp_path), numbers=spark.range(3))
    with pytest.raises(SparkRuntimeException, match="stopped midway"):
        publish_version(
            spark, str(tmp_path), numbers=spark.range(9), other=make_failing_df(spark)
        )
    assert read_current(spark, str(tmp_path), "numbers").count() == 3


def test_upserts_keep_latest_value_per_key_without_rewriting_base_layer(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id", KEY_VALUE_SCHEMA, max_change_sets=2)
    assert table.read().isEmpty()
    rng = random.Random(5)
    expected = dict.fromkeys(range(10), "first")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    [base_layer] = table.layers()
    for step in range(6):
        changes = {
            key: rng.choice([None, str(step)]) for key in rng.sample(range(15), step)
        }
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected.update(changes)
        assert collect_tuples(table.read()) == sorted(expected.items())
        assert table.layers()[0] == base_layer
        assert len(table.layers()) <= 3


def test_write_amplification_is_logarithmic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", KEY_VALUE_SCHEMA, max_change_sets=3)
    for key in range(28):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, "new")]))
    assert table.read().count() == 28 and len(table.layers()) == 2
    assert spark.read.parquet(*map(str, tmp_path.glob("v*/rows"))).count() == 1 + 27 * 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(SparkRuntimeException, match="stopped midway"):
        table.upsert(make_failing_df(spark))
    assert collect_tuples(table.read()) == [(1, "old")]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert collect_tuples(table.read()) == [(1, "old"), (2, "new")]


def test_work_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first_dir = create_work_folder(session, "job")
    second_dir = create_work_folder(session, "job")
    assert first_dir != second_dir
    assert Path(first_dir).is_dir() and Path(first_dir).is_relative_to(tmp_path)

    with staging_folder(session, "job") as staging_dir:
        Path(staging_dir, "part").write_text("")
    assert sorted(map(str, Path(first_dir).parent.iterdir())) == sorted(
        [first_dir, second_dir]
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


@pytest.mark.parametrize(("max_local_rows", "is_stored"), [(50, False), (49, True)])
def test_materialize_keeps_rows_and_truncates_lineage(
    spark, tmp_path, max_local_rows, is_stored
):
    spark.range(50).write.parquet(f"{tmp_path}/input")
    materialized_df = materialize(
        spark.read.parquet(f"{tmp_path}/input"), max_local_rows
    )
    assert collect_tuples(materialized_df) == [(number,) for number in range(50)]
    assert bool(materialized_df.inputFiles()) == is_stored
    assert not any(str(tmp_path) in path for path in materialized_df.inputFiles())
