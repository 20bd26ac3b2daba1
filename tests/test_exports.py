"""Tests for header-based loading of user-supplied CSV exports. All records are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import StreamingQueryException

from swabwise.jobs.preparation import load_case_files
from swabwise.operators.insights import total_cases
from swabwise.schema import ANSWERS
from swabwise.sources.case_files import Layout
from swabwise.sources.exports import read_exports
from swabwise.sources.versions import read_current
from swabwise.streaming.cases import read_loaded_cases, start_loading_files
from tests.support import collect_tuples


def make_export_bytes(header, rows, ending="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending)
    writer.writerows(
        [header, *[[row.get(name.lower()) for name in header] for row in rows]]
    )
    return buffer.getvalue().encode()


def test_resolves_header_per_file_and_preserves_extra_columns(spark, tmp_path):
    positive_row = {
        "corona": "positive",
        "fever": "TRUE",
        "id": "007",
        "ward no.": "4",
        "cases": "500",
    }
    negative_row = {
        "corona": "negative",
        "sex": "male",
        "id": "8",
        "label": "x",
        "file_name": "mine",
    }
    (tmp_path / "in").mkdir()
    first_csv = make_export_bytes(
        ["ID", *ANSWERS, "Ward no.", "cases"],
        [positive_row, {"id": "9"}],
        ending="\r\n",
    )
    second_csv = make_export_bytes(
        [*map(str.upper, ANSWERS[::-1]), "label", "id", "File_name"], [negative_row]
    )
    (tmp_path / "in/a 1.csv").write_bytes(b"\xef\xbb\xbf" + first_csv)
    (tmp_path / "in/b.csv.gz").write_bytes(gzip.compress(second_csv))
    (tmp_path / "in/c.csv").write_bytes(make_export_bytes(ANSWERS, []))
    load_case_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", Layout.HEADER)

    cases = read_current(spark, f"{tmp_path}/out", "cases")
    extra_columns = ("id", "`ward no.`", "own_cases", "own_label", "own_file_name")
    assert collect_tuples(
        cases, "file_name", *extra_columns, "label", "fever", "sex"
    ) == [
        ("a 1.csv", "007", "4", "500", None, None, 1, 1, 0),
        ("b.csv.gz", "8", None, None, "x", "mine", 0, 0, 1),
    ]
    assert collect_tuples(total_cases(cases)) == [(2,)]


def test_special_characters_round_trip_in_multi_batch_files(spark, tmp_path):
    rng = random.Random(0)
    characters = 'a é,"\\\n\r\t#\0'
    remarks = [
        "".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(25_000)
    ]
    rows = [{"id": str(i), "remark": remark} for i, remark in enumerate(remarks)]
    (tmp_path / "a.csv").write_bytes(
        make_export_bytes(["remark", *ANSWERS, "id"], rows[:12_000])
    )
    (tmp_path / "b.csv").write_bytes(
        make_export_bytes(["id", *ANSWERS, "remark"], rows[12_000:])
    )
    actual = dict(collect_tuples(read_exports(spark, str(tmp_path)), "id", "remark"))
    assert actual == {row["id"]: row["remark"] or None for row in rows}


@pytest.mark.parametrize(
    ("header", "complaint"),
    [(ANSWERS[1:], "lacks cough"), ([*ANSWERS, "SEX"], "repeats sex")],
)
def test_rejects_invalid_header_and_reports_file_name(
    spark, tmp_path, header, complaint
):
    (tmp_path / "good.csv").write_bytes(
        make_export_bytes(ANSWERS, [{"corona": "positive"}] * 9)
    )
    (tmp_path / "bad.csv").write_bytes(make_export_bytes(header, []))
    with pytest.raises(ValueError, match=f"bad.csv {complaint}"):
        read_exports(spark, str(tmp_path))


def test_streaming_load_resolves_header_per_file(spark, tmp_path):
    def write_and_ingest(file_name, header):
        row = {
            "corona": "positive",
            "fever": "true",
            "record_ref": "T1",
            "note": "a\nb",
        }
        (tmp_path / "in" / file_name).write_bytes(make_export_bytes(header, [row]))
        dirs = f"{tmp_path}/in", f"{tmp_path}/out"
        start_loading_files(spark, *dirs, layout=Layout.HEADER).awaitTermination()

    (tmp_path / "in").mkdir()
    write_and_ingest("a.csv", ["note", *ANSWERS])
    write_and_ingest("b.csv", [*ANSWERS[::-1], "Record_ref"])
    loaded = collect_tuples(
        read_loaded_cases(spark, f"{tmp_path}/out"), "file_name", "record_ref", "fever"
    )
    assert loaded == [("a.csv", None, 1), ("b.csv", "T1", 1)]
    with pytest.raises(StreamingQueryException, match="c.csv lacks known_contact"):
        write_and_ingest("c.csv", ANSWERS[:-1])
