"""Tests for the CSV reader: quoting, missing values, rejected records, file splitting and schema inference."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.errors import BadInputError
from farewright.sources.csv_files import CsvFormat, read_csv
from farewright.sources.entries import ColumnSelection
from farewright.sources.raw_files import list_files
from tests.support.compare import assert_same_rows


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(
        files: dict[str, str | bytes], schema_ddl: str | None = None, **options
    ):
        for name, content in files.items():
            (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "raw" / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return read_csv(
            spark,
            str(tmp_path / "raw"),
            schema_ddl and StructType.fromDDL(schema_ddl),
            **options,
        )

    return write_and_read


def test_preserves_text_verbatim(read):
    text = '﻿"n",s\r\n1,"a ""q"", b"\r\n\r\n2,"two\r\nlines\n"\n3, back\\\n4,"NA"\n5\n6,5" pipe'
    expected = [
        (1, 'a "q", b'),
        (2, "two\r\nlines\n"),
        (3, " back\\"),
        (4, None),
        (5, None),
        (6, '5" pipe'),
    ]
    assert_same_rows(read({"a.csv": text}, "n bigint, s string").accepted(), expected)


def test_resolves_columns_from_each_file_header(read):
    files = {
        "a.csv": "n,s\n1,x\n",
        "2025/b.csv": "\n\nmore,s,n,n\n?,y,2,9\n",
        "_SUCCESS": "",
        ".a.csv.crc": "n,s\n0,0",
    }
    raw = read(files, "n bigint, s string")
    assert_same_rows(
        raw.accepted(file_name=True), [("a.csv", 1, "x"), ("2025/b.csv", 2, "y")]
    )
    assert raw.rejected().count() == 0


def test_rejected_records_and_files_include_reason(spark, read, tmp_path):
    # The invalid bytes and values are synthetic test data.
    files = {
        "a": b"n,x\n1,2\n1,2,\n1.5,two\n3,\xff\n",
        "b": "N,y\n1,2\n",
        "c": "",
        "d": b"\xff\xfen\x00",
    }
    raw = read(files, "n bigint, x double")
    assert raw.set_rejects_aside(str(tmp_path / "rejects")).accepted().collect() == [
        (1, 2.0)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")),
        [
            ("a", "record", "surplus_fields", None, ["1", "2", ""]),
            ("a", "record", "unfit_value", "n,x", ["1.5", "two"]),
            ("a", "record", "bad_encoding", None, ["3", "?"]),
            ("b", "file", "missing_columns", "n,x", ["N", "y"]),
            ("c", "file", "unreadable", None, None),
            ("d", "file", "unreadable", None, None),
        ],
    )


def test_strict_mode_raises_only_on_invalid_input(read, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    assert (
        read({"a": "n\n1\nNA\n"}, "n bigint")
        .set_rejects_aside(rejects_path, strict=True)
        .accepted()
        .count()
        == 2
    )
    with pytest.raises(BadInputError, match="b: unfit_value n"):
        read({"b": "n\none\n"}, "n bigint").set_rejects_aside(rejects_path, strict=True)
    with pytest.raises(KeyError, match="price"):
        read({}, "n bigint, price double").set_rejects_aside(rejects_path, strict=True)


@pytest.mark.parametrize("piece_bytes", [1, 7, 64, 1000])
def test_reads_each_record_once_for_any_split_size(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    header = ["a", 'line\n"break"']
    tokens = ["x", "é\U0001f680", '"', ",", "\n", "\r\n", " ", "long\n" * 30]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in header]
        for _ in range(80)
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [[], header, *records]
    )
    (tmp_path / "big.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    files = list_files(spark, str(tmp_path / "big.csv"))
    entries = CsvFormat(piece_bytes=piece_bytes).entries(
        files, ColumnSelection(header, header)
    )
    expected = [
        (True, None, header, None, None),
        *((False, None, None, *record) for record in records),
    ]
    assert_same_rows(entries, [("big.csv", *entry) for entry in expected])


@pytest.mark.parametrize("piece_bytes", [3, 11, 1000])
def test_matches_python_csv_reader_on_random_malformed_quoting(
    spark, tmp_path, piece_bytes
):
    rng, expected = random.Random(1), []
    for index in range(1500):
        text = "a,b\n" + "".join(
            rng.choices(
                ["x", "x", ",", ",", '"', "\n", "\r\n", " ", "\ufeff"], k=index % 25
            )
        )
        (tmp_path / str(index)).write_bytes(text.encode())
        for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]:
            cells = (
                (fields, None, None)
                if len(fields) > 2
                else (None, *[*fields, None][:2])
            )
            expected.append((str(index), *cells))
    entries = CsvFormat(piece_bytes=piece_bytes).entries(
        list_files(spark, str(tmp_path)), ColumnSelection(["a", "b"])
    )
    assert_same_rows(
        entries.filter("NOT is_header").drop("is_header", "reason"), expected
    )


def test_infers_schema_from_all_values_in_all_files(read):
    files = {
        "a": f"whole,flag,day,late,huge,truth,gap\nNA,t,2025-01-01,1,{2**63},TRUE,\n3,f,2025-01-02,2,1,false,null\n",
        "b": "whole,flag,day,late,huge,truth,gap,a.b\n,,,x,,,,1.0\nword,,,,,,,,surplus\n",
    }
    df = read(files).accepted()
    assert dict(df.dtypes) == {
        **dict.fromkeys(["flag", "day", "late"], "string"),
        **dict.fromkeys(["huge", "gap", "a.b"], "double"),
        "whole": "bigint",
        "truth": "boolean",
    }
    expected = [(None, True, None), (3, False, None), (None, None, 1.0)]
    assert_same_rows(df.select("whole", "truth", "`a.b`"), expected)


def test_empty_directory_returns_empty_table_and_missing_directory_raises(
    spark, tmp_path
):
    assert (
        read_csv(spark, str(tmp_path), StructType.fromDDL("n bigint"))
        .accepted()
        .count()
        == 0
    )
    assert read_csv(spark, str(tmp_path)).accepted().columns == []
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("encoding", ["utf-8-sig", "latin-1", "utf-16"])
def test_separators_encodings_and_compression(read, encoding):
    records = [(number, f'é;"{number}"\n,') for number in range(30)]
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=";").writerows([["n", "ü"], *records])
    data = buffer.getvalue().encode(encoding)
    # The truncated file and the file with the wrong extension are synthetic test data.
    files = {
        "a.csv": data,
        "b.csv.gz": gzip.compress(data),
        "cut.gz": gzip.compress(data)[:-9],
        "not.gz": data,
    }
    raw = read(
        files, "n bigint, `ü` string", separator=";", encoding=encoding, piece_bytes=50
    )
    assert_same_rows(raw.accepted(), records * 3)
    assert_same_rows(
        raw.rejected().select("file_name", "reason"), [("cut.gz", "unreadable")]
    )


def test_rejects_unsplittable_files_with_oversized_records(read):
    unclosed = b'n\n1\n"' + b"2\n" * 200
    files = {
        "fine": "n" + "\n1" * 200,
        "cr": "n" + "\r1" * 200,
        "quote": unclosed,
        "quote.gz": gzip.compress(unclosed),
    }
    raw = read(files, "n bigint", piece_bytes=40, max_record_bytes=40)
    assert_same_rows(raw.accepted(file_name=True), [("fine", 1)] * 200)
    expected = [(name, "file", "overlong_record") for name in files if name != "fine"]
    assert_same_rows(raw.rejected().select("file_name", "scope", "reason"), expected)


def test_adds_suffixes_to_case_insensitive_duplicate_column_names(read):
    df = read(
        {"a": "id,v,v,note\n1,2,,x\n", "b": "id,v,v,w,Note\n3,4,5,6,y\n"}
    ).accepted()
    assert df.columns == ["id", "v", "v.1", "note", "w", "Note.1"]
    assert_same_rows(df, [(1, 2, None, "x", None, None), (3, 4, 5, None, 6, "y")])


def test_balances_partitions_by_file_size(spark, tmp_path):
    for index in range(400):
        (tmp_path / str(index)).write_bytes(b"x" * (200_000 if index % 10 == 0 else 1))
    files = list_files(spark, str(tmp_path))
    partition_sizes = (
        files.share_out(files.table, 200_000)
        .groupBy(F.spark_partition_id())
        .sum("size")
        .collect()
    )
    assert (files.files, files.total_bytes) == (400, 8_000_360) and max(
        size for _, size in partition_sizes
    ) < 201_000
