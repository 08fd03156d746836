"""Tests for readers and writers. The malformed lines are synthetic test data."""

import gzip
import itertools

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from carewalk.sources import files, lines
from carewalk.sources.inputs import read_input, split_location
from carewalk.sources.tables import write_table
from carewalk.sources.text import write_delimited
from tests.support.compare import assert_same_rows, read_output_lines, collect_rows
from tests.support.datasets import make_directory_line, make_npi


def test_reads_every_referral_line_from_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "first.csv").write_text('a,b,3,extra\n\nc\r\n"d,e",x\n')
    (tmp_path / "second.csv.gz").write_bytes(gzip.compress(b",f,-2\ng,h,many"))
    assert_same_rows(
        read_input(spark, "referrals", f"text:{tmp_path}"),
        [
            ("a", "b", 3),
            (None, None, None),
            ("c", None, None),
            ('"d', 'e"', None),
            (None, "f", -2),
            ("g", "h", None),
        ],
    )


def test_quoted_comma_shifts_fields_unless_read_as_quoted(spark, tmp_path):
    (tmp_path / "directory.csv").write_text(
        make_directory_line(make_npi(1), org='Care, "Inc"')
    )
    fields = ["npi_code", "f5", "f6", "f8", "f48"]
    text_df = read_input(spark, "providers", f"text:{tmp_path}").select(*fields)
    quoted_df = read_input(spark, "providers", f"quoted:{tmp_path}").select(*fields)
    assert collect_rows(text_df) == [
        (f'"{make_npi(1)}"', '"Care', ' ""Inc"""', '"First"', '""')
    ]
    assert collect_rows(quoted_df) == [(make_npi(1), 'Care, "Inc"', "Last", "", "C0")]


def test_very_long_quoted_fields_and_lines_are_parsed(frame):
    name = 'x,"' * 50_000
    line = make_directory_line(make_npi(1), org=name) + ",y" * 50_000
    parsed_df = lines.parse_quoted_directory(
        frame([[line], [line + '"']], "line string")
    )
    assert_same_rows(
        parsed_df.select("well_formed", "f5"), [(True, name), (False, None)]
    )


def test_rank_state_is_read_from_text_with_or_without_lists(spark, tmp_path):
    (tmp_path / "state").write_text("a\t0.5\t{(b),(),(b)}\t0.25\nb\t\t{}\n\t1.0E-4\n")
    assert_same_rows(
        read_input(spark, "saved_ranks", f"text:{tmp_path}"),
        [("a", 0.5, ["b", None, "b"]), ("b", None, []), (None, 0.0001, None)],
    )


def test_uri_scheme_is_not_parsed_as_format():
    assert split_location("hdfs:///edges") == ("parquet", "hdfs:///edges")
    assert split_location("text:hdfs:///edges") == ("text", "hdfs:///edges")
    assert split_location("text") == ("parquet", "text")


def test_rejects_unsupported_format_for_table(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be read as quoted"):
        read_input(spark, "taxonomy", f"quoted:{tmp_path}")


def test_rejects_missing_columns_instead_of_reading_nulls(spark, odd):
    with pytest.raises(ValueError, match="no column follower_id"):
        read_input(spark, "referrals", f"{odd.folder}/saved_ranks.parquet")


edge_case_text = st.none() | st.text(' \t\n\r",#\\aé', max_size=6)


@pytest.mark.parametrize("delimiter", ["\t", " "])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=100, max_size=150)
)
@example(rows=[("#1", "van der Berg"), ("", None), (" a ", '"'), ("a\r\nb", "\\")])
def test_delimited_text_round_trips(frame, tmp_path_factory, delimiter, rows):
    numbered_rows = [(*row, index / 7) for index, row in enumerate(rows)]
    input_df = frame(numbered_rows, "a string, b string, x double")
    output_dir = str(tmp_path_factory.mktemp("text"))
    assert_same_rows(write_delimited(input_df, output_dir, delimiter), numbered_rows)


def test_large_file_without_embedded_newlines_is_splittable_and_round_trips(
    spark, frame, tmp_path
):
    values = [None, *map("".join, itertools.product(' \t",#\\é', repeat=2)), ""]
    rows = list(itertools.product(values, repeat=2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        result_df = write_delimited(
            frame(rows, "a string, b string").coalesce(1), str(tmp_path)
        )
        assert result_df.rdd.getNumPartitions() > 3
        assert_same_rows(result_df, rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_published_edges_with_special_characters_are_valid_input(
    spark, frame, tmp_path
):
    edges = [('"a"', " b"), ("c\td", "e")]
    write_delimited(frame(edges, "user_id string, follower_id string"), str(tmp_path))
    referrals_df = read_input(spark, "referrals", f"tsv:{tmp_path}")
    assert_same_rows(referrals_df, [(*edge, None) for edge in edges])


def test_plain_values_are_written_without_quotes(frame, tmp_path):
    write_delimited(
        frame([("a b", None, 2)], "x string, y string, n int"), str(tmp_path)
    )
    assert read_output_lines(tmp_path) == ["a b\t\t2"]


@pytest.mark.parametrize(
    "write", [write_delimited, lambda *args: write_table(*args).rows]
)
def test_overwrites_only_previous_job_output(frame, tmp_path, write):
    write(frame([[1], [2]], "n int").repartition(2), str(tmp_path / "out"))
    assert collect_rows(write(frame([[3]], "n int"), str(tmp_path / "out"))) == [(3,)]

    (tmp_path / "notes.txt").write_text("keep me")
    for non_output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not a job's output"):
            write(frame([[4]], "n int"), str(non_output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_and_partially_written_records_read_as_none(spark, tmp_path):
    for name in ("whole", "truncated"):
        files.write_record(spark, str(tmp_path / name), {"step": 1})
    for name in ("half", "truncated"):
        (tmp_path / name).write_text('{"ste')
    assert files.read_record(spark, str(tmp_path / "whole")) == {"step": 1}
    for name in ("half", "truncated", "missing"):
        assert files.read_record(spark, str(tmp_path / name)) is None
