"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
import string
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, load_rows, collect_rows
from tillwork.llm import queries, simhash
from tillwork.sources.scratch import scratch_step

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def expected_groups(documents):
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in documents}
    edges = (
        pair
        for pair in combinations(hashes, 2)
        if (hashes[pair[0]] ^ hashes[pair[1]]).bit_count() <= 4
    )
    component_ids = reference_connected_components(hashes, edges)
    return [
        {
            "doc_id": key,
            "fingerprint": f"{hashes[key]:016x}",
            "component_id": component_ids[key],
        }
        for key in hashes
    ]


def test_sample_groups_match_brute_force(spark, sample_source):
    expected = expected_groups(load_rows(sample_source, "documents"))
    assert len({row["component_id"] for row in expected}) < len(
        {row["fingerprint"] for row in expected}
    )
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, sample_source)), expected
    )


def test_edge_case_groups_match_brute_force(spark, tmp_path, as_if_large):
    long_text = generate_text(30_000, 1)
    texts = [
        None,
        "",
        " \t\n",
        "A",
        "a",
        "É",
        "é",
        "a b c d e",
        "a\x0bb\x0cc\rd  e ",
        "a\u00a0b",
        "a\x1cb",
        long_text,
    ]
    documents = spark.createDataFrame(
        list(enumerate([*texts, long_text + " more"], -3)), DOCUMENT_SCHEMA
    )
    with_conflicting_columns(documents).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, str(tmp_path))),
        expected_groups(collect_rows(documents)),
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "shelf_size"),
    [(4, 8192, 10**6), (4, 7, 10**6), (4, 40, 100), (2, 50, 0), (9, 64, 10**6)],
)
def test_edges_preserve_components_across_size_settings(
    spark, radius, tile_size, shelf_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([radius, radius, radius + 1]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    expected = (
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius=radius, tile_size=tile_size, shelf_size=shelf_size
    )
    assert reference_connected_components(
        signed, edges.collect()
    ) == reference_connected_components(signed, expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster = [
        (1 << first | 1 << second,) for first, second in combinations(range(63), 2)
    ]
    edges = simhash.build_fingerprint_edges(
        spark.createDataFrame(cluster, "fingerprint long")
    )
    assert len(cluster) - 1 <= edges.count() < 10 * len(cluster)


def test_deduplication_keeps_one_document_per_group(spark, as_if_large):
    text = generate_text(3000, 1)
    other = generate_text(50, 2)
    rows = [
        (5, text),
        (2, text + " end"),
        (9, text),
        (3, other),
        (3, other),
        (None, text),
        (7, None),
        (8, ""),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    expected = [collect_rows(documents)[index] for index in (1, 3, 5, 6)]
    assert_same_rows(collect_rows(simhash.drop_near_duplicates(documents)), expected)
    groups = [
        (row["doc_id"], row["component_id"])
        for row in collect_rows(simhash.find_near_duplicate_groups(documents))
    ]
    assert sorted(groups, key=str) == [
        (2, 2),
        (3, 3),
        (3, 3),
        (5, 2),
        (7, 7),
        (8, 7),
        (9, 2),
        (None, None),
    ]


def test_scratch_space_retains_only_duplicate_ids(spark):
    with scratch_step(spark):
        deduplicated = simhash.drop_near_duplicates(
            spark.createDataFrame([(1, "twice"), (2, "twice")], DOCUMENT_SCHEMA)
        )
        table_dir = Path(urlparse(deduplicated.inputFiles()[0]).path).parent
        assert list(table_dir.parent.iterdir()) == [
            table_dir
        ] and deduplicated.collect() == [(1, "twice")]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    ).isEmpty()
