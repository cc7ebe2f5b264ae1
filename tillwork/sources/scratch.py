"""Manage intermediate tables, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import is_local
from tillwork.sources.files import resolve_hadoop_path

_application_folders: dict[tuple[str, str], str] = {}
_step_scratch_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _create_app_temp_dir(spark: SparkSession) -> str:
    """Return this application's own temp directory, which is created on first use and deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        file_system, app_dir = resolve_hadoop_path(
            spark, f"{checkpoint_dir}/tillwork-{uuid4().hex}"
        )
        file_system.mkdirs(app_dir)
        file_system.deleteOnExit(app_dir)
        _application_folders[cache_key] = app_dir.toString()
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to every executor."""
    return f"{_step_scratch_dir.get() or _create_app_temp_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    step_dir = new_scratch_path(spark, "step")
    token = _step_scratch_dir.set(step_dir)
    try:
        yield
    finally:
        _step_scratch_dir.reset(token)
        _delete_path(spark, step_dir)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result uses ``spark`` if given, else the input's session.

    A Parquet table is used rather than ``checkpoint()`` because it allows column pruning on later reads and gives the
    planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _materialize_to_path(rows, spark, new_scratch_path(spark, "table"))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with scratch_step(spark):
        return _materialize_to_path(compute(), spark, path)


def leaves_only_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a function in ``materialize_with_cleanup``. Its first argument must be the Spark session."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(
            spark, partial(function, spark, *args, **kwargs)
        )

    return wrapper


def _materialize_to_path(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_paths.pop(df, None):
            _delete_path(df.sparkSession, path)


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
