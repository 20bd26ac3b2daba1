"""Tests for CSV case file ingestion. All lines, including the malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from swabwise.jobs.preparation import audit_lines, load_case_files
from swabwise.plans import loading, replays
from swabwise.schema import CASE_FILE_HEADER
from swabwise.sources.case_files import (
    Layout,
    export_lines,
    read_case_files,
    restore_files,
)
from swabwise.sources.versions import read_current
from tests.awkward_tables import LONG_NAME
from tests.support import make_df, collect_tuples, write_rows, write_tables


def line(record_ref, result="positive", remark=""):
    return f"{record_ref},2023-02-01,TRUE,FALSE,FALSE,FALSE,FALSE,{result},Yes,male,Abroad,{remark}"


def make_file_content(*lines, ending="\n"):
    return "".join(line + ending for line in (CASE_FILE_HEADER, *lines)).encode()


def test_reads_files_with_bom_crlf_or_gzip(spark, tmp_path):
    (tmp_path / "week 1").mkdir()
    (tmp_path / "week 1/a+b.csv").write_bytes(
        b"\xef\xbb\xbf" + make_file_content(line("A"))
    )
    (tmp_path / "b.csv").write_bytes(
        make_file_content(line("B", remark="end"), ending="\r\n")
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(make_file_content(line("C", remark='"a,""b"""')))
    )
    records = read_case_files(spark, str(tmp_path))
    assert collect_tuples(records, "file_name", "record_ref", "remark") == [
        ("a+b.csv", "A", None),
        ("b.csv", "B", "end"),
        ("c.csv.gz", "C", 'a,"b"'),
    ]


def test_preserves_nul_characters(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_file_content(line("A\0", remark='"\0\0""\0"'))
    )
    records = read_case_files(spark, str(tmp_path))
    assert collect_tuples(records, "record_ref", "remark") == [("A\0", '\0\0"\0')]


def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path):
    lines = [
        line("A", remark='"never closed'),
        line('"B" 2'),
        line("C", remark="," * 30_000),
    ]
    (tmp_path / "a.csv").write_bytes(make_file_content(*lines, line("D")))
    records = collect_tuples(
        read_case_files(spark, str(tmp_path)), "record_ref", "corona"
    )
    assert len(records) == 4
    assert {("A", "positive"), ("C", "positive"), ("D", "positive")} <= set(records)


def test_header_layout_resolves_columns_by_name(spark, tmp_path):
    header = "ID,Corona,Sex,Known_contact,Age_60_above"
    symptoms = "Cough_symptoms,Fever,Sore_throat,Shortness_of_breath,Headache"
    (tmp_path / "a.csv").write_text(
        f"{header},{symptoms}\n7,negative,male,Other,No,,TRUE,,,\n"
    )
    records = read_case_files(spark, str(tmp_path), Layout.HEADER)
    assert collect_tuples(records, "corona", "sex", "fever", "id") == [
        ("negative", "male", "TRUE", "7")
    ]


def test_archived_line_loads_as_one_record_despite_carriage_returns_and_long_file_name(
    spark, awkward_dir
):
    loaded = loading.load_case_files(spark, awkward_dir)
    streamed = replays.stream_load_case_files(spark, awkward_dir)
    audit = loading.file_load_audit(spark, awkward_dir)
    expected = [("R1", 1, 1, "a\rb"), ("R2", 0, 1, "a\r,b\r"), ("R3", 1, 0, "end\r")]
    columns = ("record_ref", "label", "fever")
    has_long_name = F.col("file_name") == LONG_NAME
    assert len(LONG_NAME.encode()) == 254
    assert collect_tuples(loaded.filter(has_long_name), *columns, "remark") == expected
    assert collect_tuples(streamed.filter(has_long_name), *columns) == [
        row[:3] for row in expected
    ]
    [(audit_count,)] = collect_tuples(audit.selectExpr("sum(positives + negatives)"))
    assert loaded.count() == streamed.count() == audit_count


def test_line_feed_in_archived_line_does_not_drop_or_add_records(spark, tmp_path):
    remarks = [
        "a\nb",
        "\n" + line("X").replace(",", ";"),
        "\x10n \x10e \x10\n\x10",
        "end\r\n",
    ]
    lines = [line(f"R{i}", remark=remark) for i, remark in enumerate(remarks)]
    lines += [
        line("R4\n", remark=f'"\n{line("Y")}"'),
        line("R5", "positive\n" + line("Z")),
    ]
    rows = [
        (line_no, "a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    data_dir = write_tables(tmp_path, case_file_lines=rows)
    expected = [*zip(("R0", "R1", "R2", "R3"), remarks), ("R4\n", "\n" + line("Y"))]
    assert (
        collect_tuples(loading.load_case_files(spark, data_dir), "record_ref", "remark")
        == expected
    )
    streamed = replays.stream_load_case_files(spark, data_dir)
    assert collect_tuples(streamed, "record_ref") == [row[:1] for row in expected]
    assert collect_tuples(
        loading.file_load_audit(spark, data_dir), "positives", "dropped"
    ) == [(5, 1)]


def test_rejects_header_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CASE_FILE_HEADER.replace("Fever", "Heat") + "\n")
    with pytest.raises(ValueError, match="lacks fever"):
        read_case_files(spark, str(tmp_path), Layout.HEADER)


def test_exports_lines_verbatim(spark, tmp_path):
    lines = [line("A", remark='"a, ""b"" \\"'), "#B", "  C\t", ",", "D;E"]
    lines_df = make_df(
        spark,
        "case_file_lines",
        [(i, "a.csv", i, line) for i, line in enumerate(lines)],
    )
    export_lines(lines_df.coalesce(1), f"{tmp_path}/files")
    [output_file] = tmp_path.glob("files/*.csv")
    assert output_file.read_bytes() == make_file_content(*lines)


def test_restores_large_file_in_parts_with_original_name(spark, tmp_path):
    rows = [(i, "big.csv", i * 100_000, line(i)) for i in range(1, 41)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    restore_files(make_df(session, "case_file_lines", rows), f"{tmp_path}/files")
    assert len(list(tmp_path.glob("files/*/*.csv"))) > 1
    assert (
        collect_tuples(read_case_files(spark, f"{tmp_path}/files"), "file_name")
        == [("big.csv",)] * 40
    )


def test_reload_overwrites_table(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_file_content(line("A"), line("A"), line("B", "other"))
    )
    for _ in range(2):
        load_case_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/out")
        cases = read_current(spark, f"{tmp_path}/out", "cases")
        assert collect_tuples(cases, "record_ref") == [("A",), ("A",)]


def test_quarantines_dropped_lines_with_file_name_and_line_number(spark, tmp_path):
    lines = [
        CASE_FILE_HEADER,
        line("A"),
        "",
        line("B", "Positive"),
        "cut,off",
        line('"C\uffff"'),
    ]
    rows = [
        (line_no, "a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    audit_lines(
        spark,
        write_rows(tmp_path / "lines", "case_file_lines", rows),
        f"{tmp_path}/out",
    )
    quarantined = collect_tuples(read_current(spark, f"{tmp_path}/out", "quarantine"))
    assert quarantined == [("a.csv", 4, lines[3]), ("a.csv", 5, "cut,off")]
