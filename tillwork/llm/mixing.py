"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import nest_rows
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize

# Counts this many standard deviations from the mean are too unlikely for any 53-bit uniform sample to reach.
_TAIL_STDDEVS = 10
# Replication of a document is split across tasks when it has more than this many copies.
COPIES_PER_TASK = 1024


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share and return the documents in a global random order.

    Each document's copy count is Poisson distributed, with its source's rate from ``compute_sampling_rates`` as the
    mean. Sampling and ordering use hashes of ``seed`` and ``doc_id``, so neither depends on partitioning or retries.

    Returns the input columns plus a zero-based ``copy`` index and the ``shuffle_key`` that rows are sorted by; these
    two replace input columns of the same names. A null source is treated as a separate source. Rows with the same
    ``doc_id`` share a random draw, and each is replicated; a row with a null id uses a hash of its content. Text passes
    through unchanged, even if null, empty or long. Empty input returns an empty result.
    """
    rates = compute_sampling_rates(
        documents, weights, exponent=exponent, epochs=epochs, size=size
    )
    rates = materialize(
        rates.filter("rate > 0").select(
            _source_join_key(), _poisson_distribution(F.col("rate")).alias("law")
        )
    )
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    sampling_key = F.coalesce(
        F.col("doc_id").cast("long"), F.xxhash64(F.struct("*").cast("string"))
    ).alias("doc_id")
    docs_with_counts = lookup(
        nest_rows(documents, _source_join_key(), sampling_key), rates, "source_key"
    ).select(
        "doc_id",
        "row",
        F.explode(F.array(_poisson_quantile(F.col("law"), uniform_sample))).alias(
            "copies"
        ),
    )
    max_copies = rates.agg(F.max("law.highest")).first()[0] or 0
    copies = _replicate(docs_with_counts.filter("copies > 0"), max_copies)
    shuffled = copies.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), "doc_id", "copy")
    ).orderBy("shuffle_key")
    passthrough_columns = [
        name
        for name in documents.columns
        if name.lower() not in ("copy", "shuffle_key")
    ]
    return shuffled.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "copy",
        "shuffle_key",
    )


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` of the mix and required sampling ``rate`` for each ``source``.

    The ``size`` argument measures a document, such as by token count; it defaults to 1, and null counts as 0. The mix
    is ``epochs`` times as large as the input. ``weights`` are relative, and sources without a weight are excluded from
    the mix. If ``weights`` is omitted, a source's weight is its size raised to ``exponent``: 1 keeps the original
    proportions and 0 makes them uniform. Weights of missing or zero-size sources are redistributed among the others.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    weight = (
        F.pow("size", F.lit(exponent))
        if weights is None
        else _lookup_source_weight(weights)
    )
    sizes = documents.groupBy("source").agg(F.sum(size).alias("size"))
    sizes = materialize(
        sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * (epochs * float(total_size or 0)), "size"), F.lit(0.0)
    )
    return sizes.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    entries = [
        ("" if source is None else f"={source}", float(weight))
        for source, weight in weights.items()
    ]
    weight_map = F.create_map(
        *(F.lit(item) for entry in entries for item in entry)
    ).cast("map<string, double>")
    return F.coalesce(F.try_element_at(weight_map, _source_join_key()), F.lit(0.0))


def _poisson_distribution(rate: Column) -> Column:
    """Build a truncated Poisson distribution as a struct of ``rate``, ``lowest``, ``highest`` and ``probability``.

    ``probability`` is the probability mass at the lowest count. It is computed by normalising the terms from ``lowest``
    to ``highest``, since ``exp(-rate)`` underflows at high rates.
    """
    half_width = _TAIL_STDDEVS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    max_count = F.ceil(rate + half_width)
    total = F.aggregate(
        F.sequence(max_count, min_count + 1),
        F.lit(1.0),
        lambda acc, count: 1 + acc * rate / count,
    )
    return F.struct(
        rate.alias("rate"),
        min_count.alias("lowest"),
        max_count.alias("highest"),
        (1 / total).alias("probability"),
    )


def _poisson_quantile(distribution: Column, uniform_sample: Column) -> Column:
    """Return the smallest count whose cumulative probability is at least ``uniform_sample`` (the inverse CDF)."""

    def make_state(count: Column, pmf: Column, previous_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"),
            pmf.alias("probability"),
            (previous_cdf + pmf).alias("total"),
        )

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["probability"] * distribution["rate"] / count, acc["total"]
        )
        return F.when(acc["total"] < uniform_sample, next_state).otherwise(acc)

    initial_state = make_state(
        distribution["lowest"], distribution["probability"], F.lit(0.0)
    )
    return F.aggregate(
        F.sequence(distribution["lowest"] + 1, distribution["highest"]),
        initial_state,
        accumulate_cdf,
    )["count"]


def _replicate(docs_with_counts: DataFrame, max_copies: int) -> DataFrame:
    """Explode to one row per ``copy``. Large copy counts are split into blocks and repartitioned to avoid skew."""
    blocks = docs_with_counts.withColumn("first", F.lit(0).cast("long"))
    if max_copies > COPIES_PER_TASK:
        is_skewed = F.col("copies") > COPIES_PER_TASK
        block_starts = F.explode(
            F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_TASK))
        )
        skewed_blocks = docs_with_counts.filter(is_skewed).withColumn(
            "first", block_starts
        )
        num_partitions = int(
            docs_with_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks = blocks.filter(~is_skewed).unionByName(
            skewed_blocks.repartition(num_partitions, "doc_id", "first")
        )
    last_copy = F.least(F.col("first") + COPIES_PER_TASK, "copies") - 1
    return blocks.select(
        "doc_id", "row", F.explode(F.sequence("first", last_copy)).alias("copy")
    )
