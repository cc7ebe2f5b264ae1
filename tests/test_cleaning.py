"""Tests for medians, imputation, profiling and the side outputs of the cleaning jobs."""

import random
from statistics import median

import pytest

from tests.rows import make_listing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    get_physical_plan,
    read_export,
    collect_rows,
    distinct_values,
)
from tillwork.operators import cleaning, profiling
from tillwork.operators.medians import VALUES_PER_TASK, group_medians
from tillwork.plans import listing_cleaning
from tillwork.plans.listing_cleaning import OPTIONAL_TEXT_COLUMNS
from tillwork.plans.listing_cleaning_sql import CLEAN_CSV_BY_HEADER
from tillwork.shop import LISTING_MEASURES, LISTING_SCHEMA

NAN = float("nan")


@pytest.mark.parametrize(
    "values_per_task", [VALUES_PER_TASK, 0], ids=["in-one-task", "across-tasks"]
)
def test_medians_are_exact(spark, as_if_large, values_per_task):
    rng = random.Random(3)
    groups = {
        "hot, even": [rng.random() for _ in range(1000)],
        "hot, odd": [rng.gauss(0, 1e9) for _ in range(1001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(300)],
        "two halves": [1.0] * 50 + [4.0] * 50,
        "single": [7.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in (*values, None, NAN)
    ] + [("empty", NAN)]
    df = spark.createDataFrame(rows, "name string, value double")
    medians_df = group_medians(df, "value", "name", values_per_task=values_per_task)
    assert dict(medians_df.collect()) == {
        name: median(values) for name, values in groups.items()
    }


def test_fill_median_preserves_fraction_and_leaves_all_null_column_null(spark):
    df = spark.createDataFrame(
        [(number, None) for number in (1, 2, 3, 10, None)], "some int, none double"
    )
    assert list(map(tuple, cleaning.fill_median(df, ["some", "none"]).collect()))[
        -1
    ] == (2.5, None)


def test_fill_constant_fills_only_selected_columns_including_numeric(spark):
    df = spark.createDataFrame(
        [(NAN, "", None)], "number double, blank string, other string"
    )
    assert tuple(cleaning.fill_constant(df, ["number", "blank"], "?").first()) == (
        "?",
        "",
        None,
    )


def test_fill_median_is_idempotent(spark, odd_source):
    filled_df = listing_cleaning.fill_numeric_medians(spark, odd_source)
    assert_same_rows(
        collect_rows(cleaning.fill_median(filled_df, LISTING_MEASURES)),
        collect_rows(filled_df),
    )


def test_duplicate_count_respects_null_positions_and_matches_rows_dropped(spark):
    distinct_rows = [
        ("x", None, 1.0),
        (None, "x", 1.0),
        ("", "x", 1.0),
        ("x", "", 1.0),
        (None, None, None),
    ]
    df = spark.createDataFrame(
        distinct_rows + [(None, None, NAN)] * 2, "a string, b string, c double"
    )
    summary = profiling.summarize_stages(df, {"raw": lambda stage_df: stage_df}).first()
    assert (summary.row_count, summary.missing_cells, summary.duplicate_rows) == (
        7,
        11,
        2,
    )
    assert cleaning.drop_duplicates(df).count() == 5
    assert tuple(profiling.duplicate_rows(df).first()) == (None, None, None, 2)


def test_column_types_are_listed_in_order(spark):
    types_df = profiling.column_types(
        spark.createDataFrame([], "b date, a decimal(5,2)")
    )
    assert list(map(tuple, types_df.collect())) == [
        (1, "b", "date"),
        (2, "a", "decimal(5,2)"),
    ]


@pytest.mark.parametrize("deduplicate", [False, True])
def test_clean_listing_folder_writes_export_and_reports(
    spark, tmp_path, output, deduplicate
):
    records = [
        "1,Scarf,,5,,10,,2",
        "1,Scarf,,5,,10,,2,Not Available",
        "2,,,NA,,40,,3",
        "3,Cap",
        "4" + "," * 13,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([",".join(LISTING_SCHEMA.names), *records])
    )
    cleaned_df = listing_cleaning.clean_listing_folder(
        spark, str(tmp_path / "in"), output, deduplicate=deduplicate
    )

    exported = read_export(f"{output}/cleaned")
    assert cleaned_df.count() == len(exported) == 4 - deduplicate
    assert distinct_values(
        exported, "listing_id", "title", "discount", "videos", "total_amount"
    ) == {
        ("1", "Scarf", "10.0", "Not Available", "10.0"),
        ("2", "", "40.0", "Not Available", ""),
        ("3", "Cap", "10.0", "Not Available", ""),
    }
    assert distinct_values(load_rows(output, "quarantine"), "record") == {
        (records[-1],)
    }
    assert distinct_values(load_rows(output, "summary"), "stage", "duplicate_rows") >= {
        ("loaded", 0),
        ("filled", 1),
    }
    missing_counts = distinct_values(
        load_rows(output, "missing_values"),
        "column_name",
        "missing_before",
        "missing_after",
    )
    assert missing_counts >= {
        ("discount", 1, 0),
        ("what_customers_said", 3, 0),
        ("title", 1, 1),
    }


def test_deduplication_reports_removed_row_count(spark, make_source, output):
    source = make_source(
        listings=[
            make_listing(1, discount=5.0),
            make_listing(1),
            make_listing(1, discount=NAN),
            make_listing(2),
        ]
    )
    listing_cleaning.clean_listings_deduplicated(spark, source, output=output)
    assert load_rows(output, "summary") == [
        {"rows_before": 4, "rows_after": 2, "rows_removed": 2}
    ]
    assert len(read_export(f"{output}/cleaned")) == 2


def make_files_with_varied_headers():
    """Build synthetic CSV files: reordered with extra columns, very wide, missing required columns, and header-only."""
    text_header = "what_customers_said,seller_name,videos,seller_information,variations"
    reordered_header = f'rating,discount,"a,b",ratings_count,initial_price,total_amount,Title,title,rating,,{text_header}'
    wide_header = ",".join(f"x{i}" for i in range(40))
    contents = [
        f'{reordered_header}\r\n4.5,60,"p\nq",3,10,99, up ,low,again,NA\r\n\r\n3,NA\r\n{"," * 15}\r\n',
        f"{wide_header},{text_header},initial_price,ratings_count,discount\n{',' * 39}last,,Loom,,,,2,2,20",
        "title,Discount,initial_price\nCap,5,5\n",
        f"initial_price,discount,ratings_count,{text_header},unused",
    ]
    return [
        {"file_id": file_id, "file_name": "a.csv", "content": text}
        for file_id, text in enumerate(contents, 1)
    ]


def test_input_files_are_cleaned_using_per_file_headers(
    spark, make_source, output, as_if_large
):
    source = make_source(listing_files=make_files_with_varied_headers())
    cleaned_df = listing_cleaning.clean_csv_by_header(spark, source, output=output)
    columns = (
        "file_id",
        "title",
        "rating",
        "discount",
        "seller_name",
        "total_amount",
        "further_values",
    )
    assert distinct_values(collect_rows(cleaned_df), *columns) == {
        (
            1,
            "low",
            4.5,
            60.0,
            "Not Available",
            30.0,
            "Title= up ;a,b=p\nq;rating=again",
        ),
        (1, None, 3.0, 40.0, "Not Available", None, None),
        (2, None, None, 20.0, "Loom", 4.0, "x39=last"),
    }
    assert_matches_sql(cleaned_df, source, CLEAN_CSV_BY_HEADER)
    assert distinct_values(load_rows(output, "quarantine"), "file_id", "record") == {
        (1, "," * 15)
    }
    [skipped_file] = load_rows(output, "set_aside_files")
    assert skipped_file["file_id"] == 3 and skipped_file["lacks"] == [
        "discount",
        "ratings_count",
        *OPTIONAL_TEXT_COLUMNS,
    ]


def test_clean_listing_folder_preserves_extra_columns(spark, tmp_path, output, caplog):
    (tmp_path / "in").mkdir()
    for file in make_files_with_varied_headers():
        (tmp_path / "in" / f"{file['file_id']}.csv").write_bytes(
            file["content"].encode("utf-8-sig")
        )
    assert (
        listing_cleaning.clean_listing_folder(
            spark, str(tmp_path / "in"), output
        ).count()
        == 3
    )
    exported = read_export(f"{output}/cleaned")
    extra_columns = [
        ".1",
        "Title.1",
        "a,b",
        "rating.1",
        "unused",
        *sorted(f"x{i}" for i in range(40)),
    ]
    assert list(exported[0]) == [*LISTING_SCHEMA.names, *extra_columns, "total_amount"]
    assert distinct_values(
        exported, "discount", "rating", "Title.1", "a,b", "rating.1", "x39"
    ) == {
        ("60.0", "4.5", " up ", "p\nq", "again", ""),
        ("40.0", "3.0", "", "", "", ""),
        ("20.0", "", "", "", "", "last"),
    }
    assert "1 files lack the column discount" in caplog.text


def test_duplicate_rows_prefilters_by_hash_before_grouping_full_rows(spark, odd_source):
    plan = get_physical_plan(
        profiling.duplicate_rows(spark.read.parquet(f"{odd_source}/listings.parquet"))
    )
    assert plan.index("Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_before_and_after_null_counts_use_single_scan(spark, odd_source):
    assert (
        get_physical_plan(listing_cleaning.null_counts(spark, odd_source)).count(
            "ReadSchema"
        )
        == 1
    )
