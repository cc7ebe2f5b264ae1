"""Read and write RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillwork.functions.missing import named
from tillwork.functions.parsing import try_parse
from tillwork.operators.frames import without_nan
from tillwork.operators.joins import estimated_bytes, lookup
from tillwork.sources.scratch import materialize, drop_materialized

# Tokens treated as null in input files, in addition to the empty field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Columns added by ``read_records``: the source file path, and the raw text of records with too many fields.
FILE, OVERLONG = "_file", "_overlong"
# Column in which ``align_by_name`` collects the fields that were not requested.
FURTHER = "_further"
_FURTHER_TYPE = "array<struct<name: string, occurrence: int, text: string>>"

# Set lineSep explicitly: with auto-detection, Spark rewrites line breaks inside quoted fields.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_INFERRED_TYPES = (LongType(), DoubleType(), StringType())

# Spark only parallelizes file listing when there are more than 32 sibling directories.
_FEWEST_SHARDS = 40
# Approximate number of bytes each task unpacks from a table of files.
UNPACKED_BYTES_PER_TASK = 2**26
# Number of fields assumed on the first read. Files are read again if any header is wider.
_USUAL_WIDTH = 20

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?:\n|\z)"


def file_writer(
    files_df: DataFrame, *, large_bytes: int = 2**24, part_records: int = 20_000
) -> DataFrameWriter | DataStreamWriter:
    """Return a batch or streaming writer that saves each ``content`` value as a file in ``shard=<n>/file_id=<id>``.

    Sharding parallelizes both the write and later file listing. Spark reads a multiline CSV file in a single task,
    so large files are split at record boundaries into several parts, each with a copy of the header.
    """
    content = F.ltrim("content", F.lit("\r\n"))
    chunks = F.regexp_extract_all(
        content, F.lit(f"(?:{_RECORD}){{1,{part_records}}}+"), 0
    )
    parts_df = files_df.select(
        "file_id",
        F.regexp_extract(content, rf"\A{_RECORD}", 0).alias("header"),
        F.when(F.octet_length("content") > large_bytes, chunks)
        .otherwise(F.array(content))
        .alias("parts"),
    ).select("file_id", "header", F.posexplode("parts").alias("number", "part"))
    text = F.when(F.col("number") == 0, F.col("part")).otherwise(
        F.concat("header", "part")
    )
    num_partitions = _num_unpack_partitions(files_df)
    shard = (
        F.pmod(
            F.xxhash64("file_id", "number"), F.lit(max(num_partitions, _FEWEST_SHARDS))
        )
        .cast("int")
        .alias("shard")
    )
    sharded_df = parts_df.select(shard, "file_id", text.alias("text")).repartitionById(
        num_partitions, "shard"
    )
    writer = sharded_df.writeStream if sharded_df.isStreaming else sharded_df.write
    return (
        writer.format("text")
        .option("maxRecordsPerFile", 1)
        .partitionBy("shard", "file_id")
    )


def _num_unpack_partitions(files_df: DataFrame) -> int:
    """Choose a partition count from the estimated size. Streams have no known size, so use the shuffle partitions."""
    spark = files_df.sparkSession
    if files_df.isStreaming:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimated_bytes(files_df) // UNPACKED_BYTES_PER_TASK, 2**22),
    )


def unpacked_file_id(path_col: str = FILE) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``file_writer``."""
    return F.regexp_extract(path_col, r"file_id=(-?\d+)/[^/]*\z", 1).cast("long")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one file's header, or an empty list if there are no files."""
    if spark.read.text(path, recursiveFileLookup=True).isEmpty():
        return []
    columns = spark.read.csv(
        path, header=True, escape='"', multiLine=True, recursiveFileLookup=True
    ).columns
    return [name.removeprefix("\ufeff") for name in columns]


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Sequence[str],
    *,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read the records under a path into string columns by position, adding ``FILE`` and ``OVERLONG``.

    Pass ``spark.read`` or ``spark.readStream``. Records may end in LF or CRLF. Empty lines are skipped, short records
    are padded, and missing values become null. If no field contains a line break, ``multiline=False`` lets Spark split
    large files.
    """
    records = _read_fields(
        reader.options(**_DIALECT, multiLine=multiline), path, len(columns)
    )
    overlong = F.when(F.col("width") > len(columns), F.col("text"))
    return records.select(
        _nullify_missing_tokens(missing_tokens).alias("values"),
        FILE,
        overlong.alias(OVERLONG),
    ).select(
        *(F.get("values", index).alias(name) for index, name in enumerate(columns)),
        FILE,
        OVERLONG,
    )


class Deliveries(NamedTuple):
    """Parsed CSV files: header ``names`` per ``FILE``, and records that also carry ``values`` and ``OVERLONG``."""

    headers: DataFrame
    records: DataFrame


def read_by_header(
    spark: SparkSession,
    path: str,
    *,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
) -> Deliveries:
    """Read each file under a path using its own header. Any number of distinct headers is supported.

    Records are parsed as in ``read_records``. A record is overlong if it has more fields than its file's header.
    """
    reader = spark.read.options(**_DIALECT | {"header": False, "multiLine": multiline})
    num_fields = _USUAL_WIDTH
    record_position = F.struct(
        "block", F.monotonically_increasing_id().alias("number")
    ).alias("place")
    while True:
        records = materialize(
            _read_fields(reader, path, num_fields).select("*", record_position)
        )
        first_records = records.groupBy(FILE).agg(
            F.min_by(F.struct("place", "fields", "width"), "place").alias("header")
        )
        first_records = materialize(first_records)
        max_header_fields = first_records.agg(F.max("header.width")).first()[0] or 0
        if max_header_fields <= num_fields:
            break
        drop_materialized(records, first_records)
        num_fields = max_header_fields

    def clean_column_name(text: Column, index: Column) -> Column:
        return F.coalesce(
            F.when(index == 0, F.ltrim(text, F.lit("\ufeff"))).otherwise(text),
            F.lit(""),
        )

    names = F.transform(
        F.slice("header.fields", 1, F.col("header.width")), clean_column_name
    ).alias("names")
    headers = first_records.select(
        FILE, names, F.col("header.place").alias("header_place")
    )
    overlong = F.when(F.col("width") > F.size("names"), F.col("text")).alias(OVERLONG)
    data_records = lookup(records, headers, FILE).filter("place != header_place")
    values = _nullify_missing_tokens(missing_tokens).alias("values")
    return Deliveries(
        headers.select(FILE, "names"),
        data_records.select(FILE, "names", values, overlong),
    )


def _read_fields(
    reader: DataFrameReader | DataStreamReader, path: str, count: int
) -> DataFrame:
    """Read each record's ``FILE``, ``block``, first ``count`` or more ``fields``, ``width`` and raw ``text``."""
    # Spark keeps a record's raw text only if its field count differs from the schema's, hence the extra column.
    # The resulting warning that each header is one column short is harmless.
    field_cols = [f"_{position}" for position in range(count + 1)]
    raw = F.col("_raw")
    records = (
        reader.options(recursiveFileLookup=True, columnNameOfCorruptRecord="_raw")
        .schema(
            StructType(
                [StructField(name, StringType()) for name in (*field_cols, "_raw")]
            )
        )
        .csv(path)
        .withColumns(
            {
                FILE: F.col("_metadata.file_path"),
                "block": F.col("_metadata.file_block_start"),
            }
        )
        .filter(~raw.eqNullSafe(""))
        .withColumn(
            "width",
            F.coalesce(
                1 + _count_commas(raw) - _count_commas(F.concat_ws("", *field_cols)),
                F.lit(len(field_cols)),
            ),
        )
    )

    def strip_trailing_cr(text: Column, index: Column) -> Column:
        """Strip the CR that a CRLF line ending leaves on an unquoted last field. A quoted CR is preserved."""
        # Run the cheap check first: Spark may inline the width and recompute it for every field that passes.
        has_trailing_cr = (
            text.endswith("\r") & (index + 1 == F.col("width")) & ~raw.endswith('\r"')
        )
        return F.when(has_trailing_cr, F.left(text, F.length(text) - 1)).otherwise(text)

    # Use a single array expression: one per column would exceed the JVM's method size limit for compilation.
    fields = F.transform(F.array(*field_cols), strip_trailing_cr)
    all_fields = F.struct(*field_cols[:-1], F.rtrim(field_cols[-1], F.lit("\r")))
    rebuilt_text = F.to_csv(
        all_fields, {"escape": '"', "emptyValue": "", **_KEEP_SPACES}
    )
    return records.select(
        FILE,
        "block",
        fields.alias("fields"),
        "width",
        F.coalesce(raw, rebuilt_text).alias("text"),
    )


def _nullify_missing_tokens(missing_tokens: Sequence[str]) -> Column:
    null_tokens = F.lit(["", *missing_tokens])
    return F.transform(
        "fields", lambda text: F.when(~F.array_contains(null_tokens, text), text)
    )


def _count_commas(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))


def cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the schema's columns to their declared types. Values that cannot be parsed become null."""
    return records.withColumns(
        {field.name: try_parse(named(field.name), field.dataType) for field in schema}
    )


def to_typed_rows(
    records: DataFrame, schema: StructType, *leading_cols: Column
) -> DataFrame:
    """Apply ``cast_to_schema``, drop overlong records, and select ``leading_cols`` and the schema's columns."""
    return (
        cast_to_schema(records, schema)
        .filter(F.isnull(OVERLONG))
        .select(*leading_cols, *map(named, schema.names))
    )


def align_by_name(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``read_by_header`` records to the ``read_records`` layout, using the first field matching each column.

    All other fields go in ``FURTHER``, each with its ``name``, the zero-based ``occurrence`` of that name, and ``text``.
    """

    def find_index(name: Column | str) -> Column:
        return F.array_position("names", name).cast("int") - 1

    def attach_text(field: Column) -> Column:
        return F.struct(
            field["name"],
            field["occurrence"],
            F.get("values", field["index"]).alias("text"),
        )

    extras = (
        F.transform(extra_fields(columns), attach_text)
        .cast(_FURTHER_TYPE)
        .alias(FURTHER)
    )
    return records.select(
        *(F.get("values", find_index(name)).alias(name) for name in columns),
        extras,
        FILE,
        OVERLONG,
    )


def extra_fields(columns: Sequence[str]) -> Column:
    """Return the ``index``, ``name`` and ``occurrence`` of each header field that ``align_by_name`` leaves unmapped."""

    def describe_field(name: Column, index: Column) -> Column:
        occurrence = index - F.size(F.array_remove(F.slice("names", 1, index), name))
        return F.struct(
            index.alias("index"), name.alias("name"), occurrence.alias("occurrence")
        )

    fields = F.transform("names", describe_field)
    return F.filter(
        fields, lambda field: (field["occurrence"] > 0) | ~field["name"].isin(*columns)
    )


def overlong_records(records: DataFrame, *leading_cols: Column) -> DataFrame:
    """Return the source file and raw text of each record with too many fields."""
    overlong_df = records.filter(F.col(OVERLONG).isNotNull())
    return overlong_df.select(
        *leading_cols, F.col(FILE).alias("file"), F.col(OVERLONG).alias("record")
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each column. All-null columns default to double."""
    valid_df = records.filter(F.col(OVERLONG).isNull()).drop(FILE, OVERLONG)
    cells_df = valid_df.select(
        F.posexplode(F.array(*map(named, valid_df.columns))).alias("index", "text")
    )
    column_indexes_df = valid_df.sparkSession.range(
        len(valid_df.columns), numPartitions=1
    ).selectExpr("int(id) index")
    text = F.col("text")
    type_rank = (
        F.when(try_parse(text, LongType()).isNotNull(), 0)
        .when(try_parse(text, DoubleType()).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
    type_names = F.lit([data_type.simpleString() for data_type in _INFERRED_TYPES])
    return (
        cells_df.unionByName(column_indexes_df, allowMissingColumns=True)
        .groupBy("index")
        .agg(F.max(type_rank).alias("widest"), F.count(text).alias("non_null_count"))
        .select(
            (F.col("index") + 1).alias("position"),
            F.get(F.lit(valid_df.columns), "index").alias("column_name"),
            F.coalesce(F.get(type_names, "widest"), F.lit("double")).alias("data_type"),
            "non_null_count",
        )
    )


def inferred_schema(records: DataFrame) -> StructType:
    """Return the result of ``infer_types`` as a schema."""
    types_by_name = {
        data_type.simpleString(): data_type for data_type in _INFERRED_TYPES
    }
    columns = sorted(infer_types(records).collect())
    return StructType(
        [
            StructField(column.column_name, types_by_name[column.data_type])
            for column in columns
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options
) -> DataFrame:
    """Read a CSV file or directory as typed rows. Without a schema, use the header's names and infer the types."""
    records = read_records(
        spark.read,
        path,
        schema.names if schema else read_header(spark, path),
        **options,
    )
    return to_typed_rows(records, schema or inferred_schema(records))


def export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write UTF-8 CSV with headers to ``folder/name``, overwriting any previous export, and return the rows read back.

    Nulls, NaNs and empty strings are written as empty fields and read back as null. All other values round-trip.
    """
    path = f"{folder}/{name}"
    without_nan(df).write.options(**_DIALECT, **_KEEP_SPACES, emptyValue="").mode(
        "overwrite"
    ).csv(path)
    return (
        df.sparkSession.read.options(**_DIALECT, multiLine=True)
        .schema(df.schema)
        .csv(path)
    )
