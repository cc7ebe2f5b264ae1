"""Test helpers for writing small tables and comparing results."""

import csv
import math
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from tillwork.plans.posting import posted_tables
from tillwork.shop import SCHEMAS
from tillwork.sources.publishing import PublishedSnapshot

# Disable auto-broadcast joins and partition coalescing so tiny tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def append_rows(source, name, rows):
    """Append rows to a source table as a single Parquet file."""
    table_dir = Path(source) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write under a hidden name, then rename, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_source(folder, tables):
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def load_rows(source, name):
    """Read a source table into a list of dicts without using Spark."""
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def read_export(folder):
    """Read a directory of CSV files into a list of string-valued dicts without using Spark."""
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def collect_rows(df):
    return df.toArrow().to_pylist()


def distinct_values(rows, *columns):
    """Return the distinct value tuples for the given columns."""
    return {tuple(row[name] for name in columns) for row in rows}


def get_file_mtimes(folder):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(source, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.from_arrow(pq.read_table(f"{source}/{name}.parquet")).create(
                name
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row):
    def format_value(value):
        if isinstance(value, datetime):
            return str(value.astimezone(timezone.utc))
        return f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)

    return [(value is None, format_value(value)) for _, value in sorted(row.items())]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring order. Floats use a tolerance; NaN never matches."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, source, statement):
    expected = run_sql(source, statement)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_posted_matches_reference(spark, folder, reference_run):
    """Assert that the published orders, items, products and violations match a sequential reference run."""
    snapshot = PublishedSnapshot.at(spark, folder)
    for table, df in posted_tables(snapshot).items():
        assert_same_rows(
            collect_rows(df), reference_run.tables[table.name.removeprefix("shop_")]
        )
    assert_same_rows(
        collect_rows(snapshot.read("violations")), reference_run.violations
    )


@contextmanager
def keep_running(spark, job, source, **options):
    """Run a streaming job in a background thread until the block exits, yielding a ``wait_until(condition)`` helper."""

    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source, every=0.2, **options)
        try:
            yield wait_until
            wait_until(
                lambda: any(
                    query.status["message"].startswith("Waiting")
                    for query in spark.streams.active
                )
            )
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
        future.result()


def count_scanned_rows(df):
    """Execute a shuffle-free query and return the number of rows scanned after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def track_written_rows(monkeypatch):
    """Return a list that records the row count of each subsequent Parquet write."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        output_dir = Path(path.removeprefix("file:"))
        existing_files = set(output_dir.rglob("part-*.parquet"))
        original_write(writer, path, **options)
        counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(output_dir.rglob("part-*.parquet")) - existing_files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def track_shuffled_rows(monkeypatch):
    """Return a list that records the row count of each shuffle in the plans of subsequent Parquet writes."""
    counts = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        for child_index in range(node.children().size()):
            visit(node.children().apply(child_index))

    def write_and_count(writer, path, **options):
        writer._df.collect()
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
