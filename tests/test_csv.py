"""Tests for CSV reading and writing, compared against Python's csv module. The malformed records are synthetic."""

import csv
import io
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    load_rows,
    read_export,
    collect_rows,
    distinct_values,
)
from tillwork.plans import listing_files
from tillwork.shop import LISTING_SCHEMA
from tillwork.sources import csv_files
from tillwork.sources.tables import read_table


def parse_csv(content):
    return [fields for fields in csv.reader(io.StringIO(content, newline="")) if fields]


def write_file(tmp_path, content):
    path = tmp_path / "delivery.csv"
    path.write_bytes(content.encode())
    return str(path)


@pytest.mark.parametrize("large_bytes", [2**24, 100], ids=["whole", "cut"])
def test_unpacked_records_match_python_csv_parser(
    spark, odd_source, output, large_bytes
):
    files_df = read_table(spark, odd_source, "listing_files")
    csv_files.file_writer(files_df, large_bytes=large_bytes, part_records=16).save(
        output
    )
    assert (len(list(Path(output).rglob("part-*"))) > files_df.count()) == (
        large_bytes == 100
    )

    null_tokens = ("", *csv_files.MISSING_TOKENS)
    expected = Counter(
        (
            file["file_id"],
            len(fields) > 13,
            *(
                None if text in null_tokens else text
                for text in (fields + [""] * 13)[:13]
            ),
        )
        for file in load_rows(odd_source, "listing_files")
        for fields in parse_csv(file["content"])[1:]
    )
    records_df = csv_files.read_records(spark.read, output, LISTING_SCHEMA.names)
    actual_df = records_df.select(
        csv_files.unpacked_file_id(),
        records_df[csv_files.OVERLONG].isNotNull(),
        *LISTING_SCHEMA.names,
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_records_parse_correctly_across_buffer_boundaries(spark, tmp_path):
    tail = '1,"a,\r\n""",z\r\n\r\n2,b,"c\r"\r\n3,d\r\n4,e,f,\r\n\n5,g,h,,i\n6,,\r\n'
    for offset in range(len(tail) + 1):
        padding = "x" * (2**20 - offset - len("a,b,c\n0,,\n"))
        (tmp_path / f"{offset}.csv").write_bytes(
            f"a,b,c\n0,,{padding}\n{tail}".encode()
        )
    records_df = csv_files.read_records(
        spark.read, str(tmp_path), ["a", "b", "c"]
    ).drop(csv_files.FILE)
    expected = [
        ("1", 'a,\r\n"', "z", None),
        ("2", "b", "c\r", None),
        ("3", "d", None, None),
        ("4", "e", "f", "4,e,f,"),
        ("5", "g", "h", "5,g,h,,i"),
        ("6", None, None, None),
    ]
    actual = records_df.filter("a IS DISTINCT FROM '0'").collect()
    assert Counter(map(tuple, actual)) == dict.fromkeys(expected, len(tail) + 1)


def test_records_with_extra_fields_are_quarantined_intact_with_source_file(
    spark, make_source, output
):
    overlong_records = [
        "1" + "," * 13,
        "2" + "," * 14 + "x",
        '3,"a,\n""b"""' + "," * 12 + " end",
    ]
    content = "\r\n".join(["header", *overlong_records, '4,"' + "," * 20 + '"', ""])
    source = make_source(
        listing_files=[{"file_id": 9, "file_name": "spring.csv", "content": content}]
    )
    assert distinct_values(
        collect_rows(listing_files.csv_scan(spark, source, output=output)),
        "file_id",
        "listing_id",
    ) == {(9, 4)}
    expected = [
        {"file_id": 9, "file_name": "spring.csv", "record": record}
        for record in overlong_records
    ]
    assert_same_rows(load_rows(output, "quarantine"), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_infers_schema(spark, tmp_path, multiline):
    header = "\N{ZERO WIDTH NO-BREAK SPACE}id,list.price,shown `as`,huge,day,never\r\n"
    path = write_file(
        tmp_path,
        f'{header}+1,2,"1,000",{2**63},2024-01-02,NA\r\nN/A,1e3,7,1,,\r\n-3\r\n',
    )
    df = csv_files.read_csv(spark, path, multiline=multiline)
    assert dict(df.dtypes) == {
        "id": "bigint",
        "list.price": "double",
        "shown `as`": "string",
        "huge": "double",
        "day": "string",
        "never": "double",
    }
    assert list(map(tuple, df.collect())) == [
        (1, 2.0, "1,000", float(2**63), "2024-01-02", None),
        (None, 1000.0, "7", 1.0, None, None),
        (-3, None, None, None, None, None),
    ]


def test_profile_csv_handles_arbitrary_schema(spark, tmp_path):
    profile = collect_rows(
        listing_files.profile_csv(
            spark, write_file(tmp_path, "size,a.b\n1,x\nnull,y\n")
        )
    )
    assert distinct_values(profile, "column_name", "data_type", "missing_count") == {
        ("size", "bigint", 1),
        ("a.b", "string", 0),
    }


def test_export_overwrites_previous_output_and_is_standard_csv(
    spark, sample_source, odd_source, output
):
    listing_files.csv_export(spark, sample_source, output=output)
    listing_files.csv_export(spark, odd_source, output=output)
    string_columns = [
        field.name
        for field in LISTING_SCHEMA
        if field.dataType.simpleString() == "string"
    ]
    exported = read_export(f"{output}/listings")
    assert list(exported[0]) == LISTING_SCHEMA.names
    assert_same_rows(
        [{name: row[name] for name in string_columns} for row in exported],
        [
            {name: row[name] or "" for name in string_columns}
            for row in load_rows(odd_source, "listings")
        ],
    )


@pytest.mark.parametrize(
    "header",
    ["LISTING_ID,TITLE", ",".join(LISTING_SCHEMA.names) + ","],
    ids=["short", "long"],
)
def test_type_inference_is_positional_and_ignores_header(spark, make_source, header):
    source = make_source(
        listing_files=[
            {"file_id": 1, "file_name": "a.csv", "content": f"{header}\n{'7,' * 12}7\n"}
        ]
    )
    expected = [
        (position, name, "bigint", 1)
        for position, name in enumerate(LISTING_SCHEMA.names, 1)
    ]
    assert sorted(listing_files.csv_infer_types(spark, source).collect()) == expected


def test_unpack_partition_count_scales_with_data_size(
    spark, sample_source, monkeypatch
):
    files_df = read_table(spark, sample_source, "listing_files")
    monkeypatch.setattr(csv_files, "UNPACKED_BYTES_PER_TASK", 100)
    base_count, doubled_count = (
        csv_files._num_unpack_partitions(df)
        for df in (files_df, files_df.union(files_df))
    )
    assert base_count > 500 and doubled_count == pytest.approx(2 * base_count, abs=1)
