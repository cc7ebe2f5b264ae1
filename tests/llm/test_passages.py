"""Test passage deduplication, chaining and alignment against exhaustive n-gram search and reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    load_rows,
    get_physical_plan,
    collect_rows,
    track_written_rows,
)
from tillwork.llm import arrays, chaining, passages, queries, winnowing


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_word != right_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_no_exact_duplicates_remain(documents, results_by_id):
    """Assert that at most one document retains any part of each 50-gram and that only reported passages are removed."""
    doc_ids_by_ngram = defaultdict(set)
    for row in documents:
        words, result = (
            row["text"].encode().lower().split(),
            results_by_id[row["doc_id"]],
        )
        removed_positions = {
            pos
            for passage in result["passages"]
            for pos in range(passage["start"], passage["end"])
        }
        assert result["text"].encode().lower().split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert result["removed_words"] == len(removed_positions) and (
            removed_positions or result["text"] == row["text"]
        )
        for start in range(len(words) - 49):
            if not removed_positions.issuperset(range(start, start + 50)):
                doc_ids_by_ngram[hash(tuple(words[start : start + 50]))].add(
                    row["doc_id"]
                )
    assert max(map(len, doc_ids_by_ngram.values())) == 1


@given(*[st.lists(st.integers(0, 3), max_size=40)] * 2)
def test_edit_distance(left, right):
    assert chaining.edit_distance(left, right) == reference_edit_distance(left, right)


@given(
    st.sets(
        st.tuples(*[st.integers(0, 30).map(lambda step: step * 10)] * 2),
        min_size=1,
        max_size=40,
    )
)
def test_first_chain_is_optimal_and_each_anchor_is_used_once(anchors):
    best_scores = {}
    for x, y in sorted(anchors):
        candidate_scores = [
            score - (x - a) - (y - b)
            for (a, b), score in best_scores.items()
            if a < x and b < y
        ]
        best_scores[x, y] = chaining.ANCHOR_SCORE + max([0, *candidate_scores])
    chains = list(chaining.chain(list(anchors)))
    assert len(chains[0]) * chaining.ANCHOR_SCORE - sum(chains[0][-1]) + sum(
        chains[0][0]
    ) == max(best_scores.values())
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


@given(
    st.sets(
        st.tuples(
            st.integers(0, 5), *[st.integers(0, 30).map(lambda step: step * 10)] * 2
        ),
        max_size=40,
    )
)
def test_batch_chaining_matches_per_pair_chaining(anchors):
    anchors = list(anchors)
    indices, offsets = chaining.chain_batch(
        *np.array(anchors, np.int64).reshape(-1, 3).T
    )
    expected = [
        [(pair_id, *anchor) for anchor in chain]
        for pair_id in range(6)
        for chain in chaining.chain(
            [anchor[1:] for anchor in anchors if anchor[0] == pair_id]
        )
    ]
    assert sorted(
        [anchors[index] for index in indices[start:end]]
        for start, end in pairwise(offsets)
    ) == sorted(expected)


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=20), min_size=1, max_size=6),
    *[st.integers(1, 6)] * 2,
)
def test_batch_winnowing_matches_per_text_winnowing(texts, ngram_size, window_size):
    texts, offsets = [
        np.array(text, np.int32) for text in texts
    ], arrays.lengths_to_offsets(list(map(len, texts)))
    seeds_per_text = [
        winnowing.winnow(winnowing.rolling_hashes(text, ngram_size), window_size)
        for text in texts
    ]
    expected = [
        (seed, start + pos)
        for start, seeds in zip(offsets, seeds_per_text)
        for seed, pos in zip(*seeds)
    ]
    assert (
        list(
            zip(
                *winnowing.winnow_batch(
                    np.concatenate(texts), offsets, ngram_size, window_size
                )
            )
        )
        == expected
    )


def test_splits_chain_instead_of_aligning_large_gap():
    shared, gap = list(range(100)), 10**6
    words, source_words = (
        [*shared, *range(start, start + gap), *shared] for start in (gap, 2 * gap)
    )
    alignments = chaining.align(
        words, source_words, [(40, 40), (gap + 140, gap + 140)], 8
    )
    assert [alignment[:2] for alignment in alignments] == [
        (0, 100),
        (gap + 100, gap + 200),
    ]


def test_sample_dedup_removes_all_exact_duplicates_without_false_positives(
    spark, sample_source
):
    documents = load_rows(sample_source, "documents")
    results_by_id = collect_by_id(
        queries.documents_without_repeats(spark, sample_source)
    )
    assert_no_exact_duplicates_remain(documents, results_by_id)
    words_by_id = {
        row["doc_id"]: row["text"].encode().lower().split() for row in documents
    }
    for doc_id, row in results_by_id.items():
        for passage in row["passages"]:
            removed_words = words_by_id[doc_id][passage["start"] : passage["end"]]
            source_words = words_by_id[passage["source_id"]][
                passage["source_start"] : passage["source_end"]
            ]
            assert passage["source_id"] < doc_id and len(removed_words) >= 50
            assert (
                chaining.edit_distance(removed_words, source_words)
                <= passage["edits"]
                <= len(removed_words) / 5
            )


def test_removes_edited_passages_in_full(spark):
    passage = generate_words(300, "shared")
    with_substitutions = [
        f"x{pos}" if pos % 30 == 15 else word for pos, word in enumerate(passage)
    ]
    with_deletions = [word for pos, word in enumerate(passage) if pos % 30 != 15]
    with_insertions = [
        f"{word} new words" if pos % 30 == 15 else word.title()
        for pos, word in enumerate(passage)
    ]
    variants = [
        passage,
        with_substitutions,
        with_deletions,
        [word.replace("É", "é") for word in with_insertions],
    ]
    contexts = [
        (generate_text(70, seed), generate_text(9, -seed - 1)) for seed in range(10, 14)
    ]
    texts = [
        f"{prefix} {' '.join(words)}\n{suffix}"
        for words, (prefix, suffix) in zip(variants, contexts)
    ]
    results_by_id = collect_by_id(
        passages.remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [results_by_id[doc_id]["text"] for doc_id in range(4)] == [
        texts[0],
        *map("\n".join, contexts[1:]),
    ]
    removed_passages = [
        passage for doc_id in range(4) for passage in results_by_id[doc_id]["passages"]
    ]
    assert [
        passage["edits"] for passage in removed_passages if passage["source_id"] == 0
    ] == [10, 10, 20]


def test_detects_short_passages_with_frequent_edits(spark):
    texts, expected = [], []
    for i, step in enumerate([9, 10, 12] * 20):
        passage, edit_positions = generate_words(60, f"short {i}"), range(7, 54, step)
        texts += [
            " ".join(passage),
            " ".join(
                "x" if pos in edit_positions else word
                for pos, word in enumerate(passage)
            ),
        ]
        expected.append((2 * i + 1, 2 * i, 0, 60, 0, 60, len(edit_positions)))
    assert (
        sorted(
            passages.find_repeated_passages(create_documents_df(spark, texts)).collect()
        )
        == expected
    )


def test_detects_edited_passages_when_fragments_occur_earlier(spark, as_if_large):
    texts, expected = [], []
    for i, (old, new, edits) in enumerate(
        [("x", "y", 1), ("x", "", 1), ("", "y z", 2)]
    ):
        prefix = generate_text(30, f"head {i}")
        suffix = generate_text(30, f"tail {i}")
        texts += [
            prefix,
            suffix,
            f"{prefix} {old} {suffix}",
            f"{prefix} {new} {suffix}",
        ]
        expected.append(
            (
                len(texts) - 1,
                len(texts) - 2,
                0,
                60 + len(new.split()),
                0,
                60 + len(old.split()),
                edits,
            )
        )
    assert (
        sorted(
            passages.find_repeated_passages(create_documents_df(spark, texts)).collect()
        )
        == expected
    )


def test_detects_edited_passage_when_source_is_fully_removed(spark):
    prefix = generate_words(60, "head")
    suffix = generate_words(60, "tail")
    texts = map(
        " ".join, [prefix, suffix, prefix + suffix, [*prefix[30:], "y", *suffix[:30]]]
    )
    results_by_id = collect_by_id(
        passages.remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [results_by_id[doc_id]["removed_words"] for doc_id in range(4)] == [
        0,
        0,
        120,
        61,
    ]


def test_detects_edited_passage_when_all_fragment_pairs_occur_earlier(spark):
    lines = [generate_text(13, f"line {i}") for i in range(4)]
    texts = [
        *lines,
        *map(" ".join, combinations(lines, 2)),
        " x ".join(lines),
        " y ".join(lines),
    ]
    matches_df = passages.find_repeated_passages(create_documents_df(spark, texts))
    assert matches_df.collect() == [(11, 10, 0, 55, 0, 55, 3)]


def test_detects_all_template_copies_with_earlier_fragments_without_listing_all_pairs(
    spark, as_if_large
):
    prefix = generate_text(30, "head")
    suffix = generate_text(30, "tail")
    texts = [
        prefix,
        suffix,
        *(f"{prefix} {doc_id} {suffix}" for doc_id in range(2, 500)),
    ]
    matches = passages.find_repeated_passages(
        create_documents_df(spark, texts)
    ).collect()
    assert {(row.doc_id, *row[2:]) for row in matches} == {
        (doc_id, 0, 61, 0, 61, 1) for doc_id in range(3, 500)
    }
    assert all(2 <= row.source_id < row.doc_id for row in matches)
    # The variable word affects which adjacent seeds winnowing selects, so each may first occur in a different document.
    assert len({row.source_id for row in matches}) <= 1 + 2 * (passages.WINDOW_SIZE - 1)


def test_ignores_short_and_within_document_duplicates(spark):
    too_short = generate_text(49, "short")
    min_length_text = generate_text(50, "enough")
    within_doc = generate_text(80, "inner")
    texts = [
        f"a {too_short} b",
        f"c {too_short} d",
        f"e {min_length_text} f",
        f"g {min_length_text} h {min_length_text}",
        f"{within_doc} {within_doc}",
    ]
    matches_df = passages.find_repeated_passages(create_documents_df(spark, texts))
    assert sorted(matches_df.collect()) == [
        (3, 2, 1, 51, 1, 51, 0),
        (3, 2, 52, 102, 1, 51, 0),
    ]


def test_removes_exact_duplicates_from_recombined_fragments(spark, as_if_large):
    rng = random.Random(0)
    base_passages = [generate_words(90, seed) for seed in range(6)] + [
        ["again"] * 90,
        ["tick", "tock", "tack"] * 30,
    ]
    texts = [
        " ".join(words[start : start + 35])
        for words in base_passages
        for start in range(0, 70, 10)
    ]
    for i in range(150):
        fragments = (
            rng.choice(base_passages)[rng.randrange(45) :][: rng.randint(30, 60)]
            for _ in range(3)
        )
        texts.append(f" own{i} ".join(map(" ".join, fragments)))
    docs_df = create_documents_df(spark, texts)
    assert_no_exact_duplicates_remain(
        collect_rows(docs_df), collect_by_id(passages.remove_repeated_passages(docs_df))
    )


def test_single_repeated_word_yields_bounded_match_count(spark):
    texts = ["again " * 20, "again " * 500, "again " * 500]
    results_by_id = collect_by_id(
        passages.remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [results_by_id[doc_id]["removed_words"] for doc_id in range(3)] == [
        0,
        0,
        500,
    ]
    assert len(results_by_id[2]["passages"]) <= 20


def test_passage_shared_by_all_documents_yields_one_row_per_duplicate(
    spark, as_if_large
):
    shared = generate_text(60, "shared")
    matches_df = passages.find_repeated_passages(
        create_documents_df(
            spark, [f"{doc_id} {shared} {-doc_id}" for doc_id in range(2000)]
        )
    )
    assert sorted(matches_df.collect()) == [
        (doc_id, 0, 1, 61, 1, 61, 0) for doc_id in range(1, 2000)
    ]


def test_does_not_materialize_one_row_per_seed_or_bridge(spark, monkeypatch):
    prefix = generate_text(30, "head")
    suffix = generate_text(30, "tail")
    texts = [
        prefix,
        suffix,
        *(
            f"{generate_text(500, doc_id)} {prefix} {doc_id} {suffix}"
            for doc_id in range(2, 40)
        ),
    ]
    row_counts = track_written_rows(monkeypatch)
    matches = passages.find_repeated_passages(
        create_documents_df(spark, texts)
    ).collect()
    assert {(row.doc_id, row.start, row.end) for row in matches} == {
        (doc_id, 500, 561) for doc_id in range(3, 40)
    }
    assert max(row_counts) <= 10 * len(texts)


def test_seed_row_count_scales_linearly_with_corpus_size(spark, monkeypatch):
    session = spark.newSession()
    row_counts = track_written_rows(monkeypatch)
    max_row_counts = []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    for num_docs in (20, 100):
        session.conf.set("spark.sql.shuffle.partitions", num_docs // 4)
        texts = [generate_text(1000, doc_id) for doc_id in range(num_docs)] * 2
        matches_df = passages.find_repeated_passages(
            create_documents_df(session, texts)
        )
        assert sorted(matches_df.collect()) == [
            (num_docs + doc_id, doc_id, 0, 1000, 0, 1000, 0)
            for doc_id in range(num_docs)
        ]
        max_row_counts.append(max(row_counts))
    assert max_row_counts[1] <= 6 * max_row_counts[0]


def test_alignment_extends_beyond_seeds(spark):
    passage = generate_words(220, "shared")
    edited = [
        "x" if pos % 6 == 5 and not 95 < pos < 125 else word
        for pos, word in enumerate(passage[:215])
    ]
    matches_df = passages.find_repeated_passages(
        create_documents_df(spark, map(" ".join, [passage, edited])), seed_words=8
    )
    assert matches_df.collect() == [(1, 0, 0, 215, 0, 215, edited.count("x"))]


def test_lowest_id_retains_passage_regardless_of_row_order(spark):
    rows = [(doc_id, generate_text(60, "shared")) for doc_id in (7, 2**62, -(2**62), 3)]
    matches_df = passages.find_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    )
    assert sorted(matches_df.collect()) == [
        (doc_id, -(2**62), 0, 60, 0, 60, 0) for doc_id in (3, 7, 2**62)
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    shared = generate_text(60, "shared")
    long_text = generate_text(200_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, f" {shared}\n"),
        (4, shared),
        (None, shared),
        (5, f"{long_text} {shared}"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENT_SCHEMA)
    )
    expected_changes = {
        4: {"text": "", "removed_words": 60},
        5: {"text": long_text, "removed_words": 60},
    }
    expected = [
        row | expected_changes.get(row["doc_id"], {"removed_words": 0})
        for row in collect_rows(docs_df)[:-1]
    ]
    assert_same_rows(
        collect_rows(passages.remove_repeated_passages(docs_df).drop("passages")),
        expected,
    )


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    result_df = passages.remove_repeated_passages(
        create_documents_df(spark, [generate_text(60, 0)] * 2)
    ).filter("text != ''")
    assert (
        get_physical_plan(result_df).count(") ArrowEvalPython")
        == result_df.count()
        == 1
    )


def test_handles_empty_input(spark):
    assert passages.remove_repeated_passages(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    ).isEmpty()
