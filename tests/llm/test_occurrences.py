"""Test first-occurrence lookup against a naive search, and check block and bucket sizing."""

import numpy as np
import pyarrow as pa
import pytest

from tillwork.llm import arrays, occurrences
from tillwork.llm.occurrences import (
    ANCHOR_DTYPE,
    PARTITION_OFFSET_SCHEMA,
    Seeds,
    find_anchors,
    in_lots,
    word_offsets,
)
from tillwork.sources.scratch import materialize


@pytest.mark.parametrize("seeds_per_byte", [0.001, 0.25, 20])
def test_anchors_do_not_depend_on_blocks_buckets_or_batches(spark, seeds_per_byte):
    def generate_word_seeds(block):
        words = arrays.unpack_ragged(block["words"], np.dtype("<i4"))[0]
        yield Seeds(words.astype(np.int64), np.arange(len(words)))

    rng = np.random.default_rng(0)
    texts = {
        int(doc_id): rng.integers(-3000, 3000, doc_id % 7 * 40)
        for doc_id in rng.permutation(60) - 9
    }
    inverted_index = {}
    for doc_id, words in sorted(texts.items()):
        for position, word in enumerate(words):
            inverted_index.setdefault(word, []).append((doc_id, position))
    expected = [
        (*posting, *postings[0])
        for postings in inverted_index.values()
        if postings[0][0] != postings[-1][0]
        for posting in postings[1:]
    ]

    session = spark.newSession()
    schema = "doc_id long, length int, words binary"
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rows = [
        (doc_id, len(words), words.astype("<i4").tobytes())
        for doc_id, words in texts.items()
    ]
    docs_df = session.createDataFrame(rows, schema).coalesce(2)
    schema = f"{schema}, {PARTITION_OFFSET_SCHEMA}"
    docs_with_offsets_df = materialize(
        docs_df.mapInArrow(lambda batches: in_lots(batches, "words"), schema)
    )
    actual = [
        (row.doc_id, position, source_id, source_position)
        for row in find_anchors(
            docs_with_offsets_df, generate_word_seeds, seeds_per_byte
        ).collect()
        for position, source_position, source_id in np.frombuffer(
            row.anchors, ANCHOR_DTYPE
        ).tolist()
    ]
    assert sorted(actual) == sorted(expected)


def test_block_emits_one_row_per_bucket_regardless_of_batching():
    def generate_seed_chunks(block):
        for positions in np.array_split(np.arange(word_offsets(block)[-1]), 10):
            yield Seeds(positions, positions)

    batches = [
        pa.record_batch({"block": [0], "doc_id": [doc_id], "length": [100]})
        for doc_id in range(5)
    ]
    emitted = pa.Table.from_batches(
        occurrences._emit_occurrences(
            batches, generate_seed_chunks, buckets=7, block_seeds=1000
        )
    )
    assert emitted["bucket"].to_pylist() == list(range(7))
    assert sorted(
        arrays.unpack_ragged(
            emitted["reports"].combine_chunks(), occurrences._OCCURRENCE_DTYPE
        )[0]["seed"]
    ) == list(range(500))


@pytest.mark.parametrize("partitions", [1, 200, 50_000])
def test_blocks_and_buckets_fit_in_memory_for_any_corpus(partitions):
    for num_seeds in (0, *(10**power for power in range(15))):
        num_buckets, seeds_per_block = occurrences._plan_buckets(num_seeds, partitions)
        assert (
            num_buckets >= partitions
            and max(num_seeds // num_buckets, seeds_per_block) <= 2**20
        )
