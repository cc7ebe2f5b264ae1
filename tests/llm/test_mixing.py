"""Test Poisson resampling against a reference inverse CDF and the target source proportions."""

import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_rows
from tillwork.llm import mixing

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source = F.when(F.col("id") < 9000, "web").when(F.col("id") < 9900, "books")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def expected_copies(doc_id, rate, seed=0):
    hash_value = xxh64_intdigest(
        struct.pack("<q", doc_id), xxh64_intdigest(struct.pack("<i", seed), 42)
    )
    uniform_sample = ((hash_value >> 12) + 0.5) / 2**52
    count = 0
    cdf = 0.0
    while (
        cdf := cdf + math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    ) < uniform_sample:
        count += 1
    return count


@pytest.mark.parametrize(
    ("documents", "rate"),
    [(2000, 0.05), (2000, 1.0), (100, 37.5), (6, 1030.0), (3, 5000.0)],
)
def test_copy_counts_match_poisson_inverse_cdf(corpus, documents, rate):
    mixed_rows = collect_rows(
        mixing.mix_sources(corpus.where(F.col("doc_id") < documents), epochs=rate)
    )
    expected = [
        (doc_id, copy)
        for doc_id in range(documents)
        for copy in range(expected_copies(doc_id, rate))
    ]
    assert sorted((row["doc_id"], row["copy"]) for row in mixed_rows) == expected


def test_sources_match_target_proportions(corpus, as_if_large):
    mixed_df = mixing.mix_sources(
        corpus, {"web": 2, "books": 5, None: 3, "absent": 40}, epochs=2
    )
    counts = Counter(row["source"] for row in collect_rows(mixed_df))
    assert counts == pytest.approx({"web": 4000, "books": 10_000, None: 6000}, rel=0.05)


def test_excludes_sources_without_weights(corpus):
    assert {
        row["source"] for row in collect_rows(mixing.mix_sources(corpus, {"books": 1}))
    } == {"books"}
    assert mixing.mix_sources(corpus, {}).isEmpty()


def test_sampling_rates_use_exponent_and_size_expression(spark):
    rows = [
        (1, "x" * 90, "long"),
        (2, "x" * 10, "short"),
        (3, None, "short"),
        (4, "", "blank"),
    ]
    rates_df = mixing.compute_sampling_rates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        exponent=0.5,
        size=F.length("text"),
    )
    assert {
        row["source"]: row["rate"] for row in collect_rows(rates_df)
    } == pytest.approx({"long": 75 / 90, "short": 25 / 10, "blank": 0})


def test_order_is_random_and_independent_of_partitioning(corpus):
    def collect_mixed_ids(docs_df, **options):
        return [
            row["doc_id"]
            for row in collect_rows(mixing.mix_sources(docs_df, **options))
        ]

    doc_ids = collect_mixed_ids(corpus)
    assert (
        doc_ids
        == collect_mixed_ids(corpus.repartition(5))
        != collect_mixed_ids(corpus, seed=1)
    )
    assert sum(a < b for a, b in zip(doc_ids, doc_ids[1:])) / len(
        doc_ids
    ) == pytest.approx(0.5, abs=0.02)


def test_preserves_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "x" * 10**6, "a"),
        (4, "twice", "a"),
        (4, "twice", "a"),
        (None, "n", "a"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).withColumn("copy", F.lit("replaced"))
    mixed_df = mixing.mix_sources(docs_df, exponent=1, epochs=8)
    assert set(mixed_df.drop("copy", "shuffle_key").collect()) == set(
        docs_df.drop("copy").collect()
    )
    assert mixed_df.where("doc_id = 4").count() == 2 * expected_copies(4, 8)
    assert mixing.mix_sources(docs_df.limit(0)).isEmpty()


def test_samples_null_id_rows_independently(corpus):
    null_id_df = corpus.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.col("doc_id").alias("text"),
        "source",
    )
    assert mixing.mix_sources(null_id_df, exponent=1).where(
        "copy = 0"
    ).count() == pytest.approx(6321, rel=0.03)


def test_physical_plan_has_no_python_udfs(corpus):
    assert not any(
        operator in get_physical_plan(mixing.mix_sources(corpus))
        for operator in ("Python", "Pandas", "Arrow")
    )


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(corpus, {"web": -1})
