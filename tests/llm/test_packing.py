"""Test sequence packing against direct tokenizer output and a reference bin-packing model."""

import os
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import load_rows, get_physical_plan, collect_rows
from tillwork.llm import packing, queries
from tillwork.llm.tokens import Encoder

FRAGMENTS = [
    *"aZé😀7'.,!\t\n\r\x0b\x1c\x85\u00a0\u2003\u0301ΣİЖ",
    " ",
    "  ",
    "word",
    "'s",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += [
    " Capital",
    "\nNext",
    " plain",
    " élan",
    "J\N{COMBINING CARON}",
    "<|Endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = Encoder(tokenizer.to_str())

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encode(pa.array(texts))
        assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            encode_text(tokenizer, text) for text in texts
        ]

    assert_token_ids_match()


def test_encodes_full_text_when_tokens_span_words():
    phrase_tokenizer = Tokenizer(models.WordLevel({"?": 0, "two words": 1}, "?"))
    assert Encoder(phrase_tokenizer.to_str())(pa.array(["two words"]))[0].tolist() == [
        1
    ]


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 4))
def test_packer_selects_best_fit_bin_and_closes_fullest_first(lengths, max_open_bins):
    packer, free_capacities, used_by_bin = (
        packing.BestFitPacker(12, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        available = min(
            (available for available in free_capacities if available >= length),
            default=12,
        )
        if available < 12 or (len(free_capacities) == max_open_bins and length < 12):
            free_capacities.remove(
                available if available < 12 else min(free_capacities)
            )
        free_capacities += [available - length] * (available > length)
        bin_id, offset = packer.place(length)
        assert offset == used_by_bin[bin_id] == 12 - available
        used_by_bin[bin_id] += length


def test_packs_all_sample_tokens_contiguously_with_high_utilisation(
    spark, sample_source, tokenizer
):
    packed_df = queries.packed_documents(spark, sample_source)
    chunks = collect_rows(packed_df)
    expected = []
    sequence_lengths = defaultdict(int)
    for row in load_rows(sample_source, "documents"):
        token_ids = np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                )
            )
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.97 * 4096 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    rows.append((6, generate_text(20_000, 0)))
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).coalesce(3)
    packed_df = packing.pack_documents(
        docs_df, queries.get_default_tokenizer_path(), 7, capacity=64, open_sequences=2
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(packing.assemble_sequences(packed_df))
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in collect_rows(packed_df):
        token_ids = np.frombuffer(
            sequences[chunk["sequence_id"]], "<u4", chunk["length"], 4 * chunk["offset"]
        )
        actual[chunk["doc_id"]].append(token_ids.tolist())
    for doc_id, text in rows:
        token_ids = [*encode_text(tokenizer, text), 7]
        expected[doc_id] += [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]
    assert actual == expected and (len(actual[3]), len(actual[4])) == (1, 2)
    assert packing.pack_documents(
        docs_df.limit(0), queries.get_default_tokenizer_path(), 7
    ).isEmpty()
