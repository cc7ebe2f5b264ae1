"""Tests for winnowing: agreement with a naive sliding-window reference, and match guarantees."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import collect_rows
from tillwork.llm import winnowing
from tillwork.llm.winnowing import KGRAM_SIZE, WINDOW_SIZE, fingerprint


@given(st.lists(st.integers(0, 4), max_size=300), st.integers(1, 256))
def test_selects_rightmost_minimum_per_window(values, window_size):
    starts = range(max(1, len(values) - window_size + 1)) if values else []
    windows = (range(start, min(len(values), start + window_size)) for start in starts)
    expected = sorted(
        {min(reversed(indices), key=values.__getitem__) for indices in windows}
    )
    hashes, positions = winnowing.winnow(np.array(values, np.uint64) << 40, window_size)
    assert (positions.tolist(), hashes.tolist()) == (
        expected,
        [values[pos] << 32 for pos in expected],
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 6))
def test_rolling_hashes_match_iff_kgrams_match(symbols, kgram_size):
    kgrams = [
        tuple(symbols[start : start + kgram_size])
        for start in range(len(symbols) - kgram_size + 1)
    ]
    hashes = winnowing.rolling_hashes(np.array(symbols, np.uint32), kgram_size).tolist()
    assert len(hashes) == len(kgrams)
    assert len(set(zip(kgrams, hashes))) == len(set(kgrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 2), max_size=120), *[st.integers(1, 9)] * 3)
def test_blockwise_winnowing_matches_single_pass(
    symbols, kgram_size, window_size, block_size
):
    symbols = np.array(symbols, np.uint32)
    expected = winnowing.winnow(
        winnowing.rolling_hashes(symbols, kgram_size), window_size
    )
    assert np.array_equal(
        winnowing.winnow_in_blocks(symbols, kgram_size, window_size, block_size),
        expected,
    )


def compare_text_pairs(spark, pairs):
    texts = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    fingerprints = texts.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    columns = F.col("a"), F.col("b")
    return fingerprints.select(
        winnowing.jaccard_similarity(*columns), winnowing.match_positions(*columns)
    ).collect()


def test_finds_long_matches_and_ignores_short_matches(spark):
    def make_pair(seed, length):
        shared = generate_text(40, seed).replace(" ", "")[:length]
        return tuple(
            f"{generate_text(seed % 9, sep)}{sep}{shared}{sep}{generate_text(30, sep)}"
            for sep in "😀#"
        )

    pairs = [make_pair(seed, KGRAM_SIZE + WINDOW_SIZE - 1) for seed in range(100)]
    for (a, b), (_, matches) in zip(
        pairs, compare_text_pairs(spark, pairs), strict=True
    ):
        assert matches and all(
            a[pos_a : pos_a + KGRAM_SIZE] == b[pos_b : pos_b + KGRAM_SIZE]
            for pos_a, pos_b in matches
        )
    assert not any(
        matches
        for _, matches in compare_text_pairs(
            spark, [make_pair(seed, KGRAM_SIZE - 1) for seed in range(100)]
        )
    )


def test_similarity_reflects_overlap_and_ignores_case_and_whitespace(spark):
    a, b, c = (generate_text(2000, seed) for seed in range(3))
    pairs = [
        (a, a.upper().replace(" ", "\n\u00a0")),
        (a + b, a + c),
        (a, b),
        (None, " "),
        ("", "x"),
    ]
    assert [
        similarity for similarity, _ in compare_text_pairs(spark, pairs)
    ] == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.02)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, "  tiny"),
        (3, "  tiny"),
        (None, "a" * 60),
        (4, long_text),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    *short_positions, long_positions = (
        row["fingerprint"]["positions"]
        for row in collect_rows(winnowing.fingerprint_documents(documents))
    )
    assert short_positions == [
        [],
        [],
        [2],
        [2],
        list(range(WINDOW_SIZE - 1, 60 - KGRAM_SIZE + 1)),
    ]
    assert long_positions[-1] > len(long_text) - 2 * (KGRAM_SIZE + WINDOW_SIZE)
    assert winnowing.fingerprint_documents(documents.limit(0)).isEmpty()
