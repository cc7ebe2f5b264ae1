"""Deduplicate exact and near-duplicate passages across documents using seed-chain-align.

1. *Seeds* are word n-gram hashes, winnowed so that any long shared run contains a shared seed.
2. Each occurrence of a seed is joined only to its first occurrence in the corpus. A passage shared by a million
   documents therefore produces a million anchors per seed instead of a quadratic number of pairs.
3. The anchors for each (document, source) pair are chained, and each chain is aligned using the surrounding words.
4. A passage whose parts first occur in different places has no single source to align with. Where all seeds have been
   seen before but no match was found, every ``min_words``-word run becomes a seed, and steps 2 and 3 are repeated.
5. Edits break those exact runs, so both steps are also repeated with *bridges*: ordered pairs of nearby, previously
   seen seeds. A bridge matches the first document that has both seeds close together, regardless of edits between them.

Words, seeds and anchors are stored as packed arrays, since Spark's per-row overhead would outweigh the computation.

Words are split on ASCII whitespace and compared case-insensitively for A to Z. Positions are zero-based word indices.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm import arrays
from tillwork.llm.chaining import MARGIN_WORDS, AnchoredTexts, align_batch, chain_batch
from tillwork.llm.corpus import (
    nest_rows,
    bloom_filter_condition,
    deduplicate_by_key,
    select_texts,
)
from tillwork.llm.occurrences import (
    ANCHOR_DTYPE,
    PARTITION_OFFSET_SCHEMA,
    Seeds,
    find_anchors,
    in_lots,
    word_offsets,
)
from tillwork.llm.winnowing import rolling_hashes, winnow_batch
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import (
    materialize,
    prompt_shuffle_cleanup,
    drop_materialized,
)

MIN_WORDS = 50
# Any 8 consecutive unchanged words contain a seed, and a passage with at most 10% of its words edited has such a run.
SEED_WORDS = 5
WINDOW_SIZE = 4

_INT32_DTYPE = np.dtype("<i4")
_WORDS_SCHEMA = "doc_id long, length int, words binary"
_SPAN_SCHEMA = "doc_id long, source_id long, start long, `end` long, source_start long, source_end long"
_SPAN_COLUMNS = ("doc_id", "source_id", "start", "end", "source_start", "source_end")
# Most alignments end within this many words of their chain. Only the rest are retried with the full margin.
_INITIAL_MARGIN_WORDS = 32
# Generate bridges for this many seeds at a time, since each seed can fan out to dozens.
_BRIDGE_SEED_BATCH_SIZE = 2**13
# Within an exact match, one anchor per this many words is enough to keep a chain connected.
_ANCHOR_SPACING = 16


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text``, keeping the first occurrence of each.

    Adds ``removed_words`` and a ``passages`` array, overwriting input columns with those names; all other columns pass
    through. Text with no duplicates, including null or empty text, is unchanged. Fully duplicated text becomes empty.
    Rows that share an id count as one document, and rows with a null id are left unchanged. Empty input returns an
    empty result.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    matches = _find_passages(documents, min_words, seed_words, window)
    passage = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "edits"
    )
    doc_passages = materialize(
        matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(passage)).alias("passages")
        )
    )
    drop_materialized(matches)
    nested = nest_rows(documents, "doc_id")
    may_have_passages = bloom_filter_condition(doc_passages)
    joined = lookup(
        nested.filter(may_have_passages),
        doc_passages,
        "doc_id",
        "left",
        keys_like=doc_passages,
    )
    joined = joined.unionByName(
        nested.filter(~may_have_passages), allowMissingColumns=True
    )
    # Only send texts that will change to the Python workers.
    text_to_edit = F.when(
        F.col("passages").isNotNull(), F.col("row.text").cast("binary")
    )
    # Mark the UDF nondeterministic, or a downstream filter on the text makes Spark run it twice, in two Python workers.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text binary, words long"
    ).asNondeterministic()
    removal_result = remove_spans_udf(text_to_edit, "passages.start", "passages.end")
    columns = {
        name.lower(): F.col("row")[name].alias(name) for name in documents.columns
    } | {
        "text": F.coalesce(F.col("cut.text").cast("string"), "row.text").alias("text"),
        "removed_words": F.col("cut.words").alias("removed_words"),
        "passages": F.coalesce("passages", F.array()).alias("passages"),
    }
    return joined.withColumn("cut", removal_result).select(*columns.values())


def find_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also appear in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end``, the corresponding source columns, and the number of ``edits`` between the
    two spans, which is at most 20% of the words. Passages may overlap. Texts are never truncated, and repeats within a
    single document are ignored.

    When documents share an exact run of ``min_words`` words, passages cover it in all but at most one of them. An
    edited passage is found through its intact seeds; any ``seed_words + window - 1`` consecutive unchanged words
    contain one. It is aligned with the first document containing each seed, each ordered pair of seeds within
    ``min_words``, and each such pair plus the minimum seed between them. This is not an all-pairs comparison, so the
    passage is missed if no seed is intact, if none of those documents contains it, or if dense edits shorten its
    alignment to fewer than ``min_words`` words. Ids and extra columns are handled as in ``remove_repeated_passages``.
    """
    return _find_passages(
        deduplicate_by_key(documents, "doc_id", "text"), min_words, seed_words, window
    )


def _find_passages(
    documents: DataFrame, min_words: int, seed_words: int, window: int
) -> DataFrame:
    if (
        min(seed_words, window) < 1
        or not seed_words + window - 1 <= min_words <= MARGIN_WORDS
    ):
        raise ValueError(
            f"min_words must be at least seed_words + window - 1, and at most {MARGIN_WORDS}."
        )
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    with prompt_shuffle_cleanup(documents.sparkSession):
        hashed = texts.mapInArrow(
            lambda batches: in_lots(_hash_words(batches), "words"),
            f"{_WORDS_SCHEMA}, {PARTITION_OFFSET_SCHEMA}",
        )
        words = materialize(hashed)
        extract_sparse = partial(
            _extract_sparse_seeds, seed_words=seed_words, window=window
        )
        anchors = find_anchors(
            words,
            extract_sparse,
            seeds_per_byte=2 / (window + 1) / _INT32_DTYPE.itemsize,
        )
        sparse_matches = _chain_and_align(anchors, words, seed_words, min_words)

        candidates = _find_uncovered_candidates(
            anchors, sparse_matches, words, min_words, seed_words, window
        )
        extract_dense = partial(_extract_full_length_seeds, min_words=min_words)
        dense_anchors = find_anchors(
            candidates, extract_dense, seeds_per_byte=1 / _INT32_DTYPE.itemsize
        )
        dense_matches = _chain_and_align(
            dense_anchors, candidates, min_words, min_words, only_outermost=True
        )
        drop_materialized(candidates, dense_anchors)

        matches = sparse_matches.union(dense_matches)
        bridge_anchors = _find_bridge_anchors(anchors, matches, min_words, seed_words)
        bridge_matches = _chain_and_align(bridge_anchors, words, seed_words, min_words)
        passages = materialize(matches.union(bridge_matches).distinct())
    drop_materialized(
        anchors, words, sparse_matches, dense_matches, bridge_anchors, bridge_matches
    )
    return passages


def _find_uncovered_candidates(
    anchors: DataFrame,
    matches: DataFrame,
    words: DataFrame,
    min_words: int,
    seed_words: int,
    window: int,
) -> DataFrame:
    """Return the few documents that may have undetected passages, with their ``words`` and candidate run ``starts``."""
    find_runs = partial(
        _find_uncovered_runs, min_words=min_words, seed_words=seed_words, window=window
    )
    eligible = anchors.filter(
        F.length("anchors")
        >= (min_words - seed_words + 1) // window * ANCHOR_DTYPE.itemsize
    )
    runs = materialize(
        _with_covered_spans(eligible, matches).mapInArrow(
            find_runs, "doc_id long, starts binary"
        )
    )
    joined = (
        words.filter(bloom_filter_condition(runs))
        .join(runs, "doc_id")
        .select("doc_id", "length", "words", "starts")
    )
    schema = f"{_WORDS_SCHEMA}, starts binary, {PARTITION_OFFSET_SCHEMA}"
    candidates = materialize(
        joined.mapInArrow(partial(in_lots, column="words"), schema)
    )
    drop_materialized(runs)
    return candidates


def _with_covered_spans(anchors: DataFrame, matches: DataFrame) -> DataFrame:
    covered = matches.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("covered")
    )
    return anchors.join(covered, "doc_id", "left")


def _find_bridge_anchors(
    anchors: DataFrame, matches: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return anchors for both endpoints of each bridge that existing matches do not cover."""
    schema = f"doc_id long, length int, anchors binary, covered array<long>, {PARTITION_OFFSET_SCHEMA}"
    batched = materialize(
        _with_covered_spans(anchors, matches).mapInArrow(
            partial(in_lots, column="anchors"), schema
        )
    )
    bridge_anchors = find_anchors(
        batched,
        partial(_extract_bridge_seeds, min_words=min_words, seed_words=seed_words),
        seeds_per_byte=1,
    )
    drop_materialized(batched)
    return bridge_anchors


def _chain_and_align(
    anchors: DataFrame,
    words: DataFrame,
    seed_words: int,
    min_words: int,
    *,
    only_outermost: bool = False,
) -> DataFrame:
    """Chain each document pair's anchors, fetch the words around each chain from both documents, and align them."""

    def align_with_margin(margin: int, chains: DataFrame) -> DataFrame:
        def build_excerpt_columns(prefix: str) -> dict[str, Column]:
            start = F.greatest(F.col(f"{prefix}start") - margin, F.lit(0))
            end = F.col(f"{prefix}end") + margin
            byte_offset, byte_length = (
                (count * _INT32_DTYPE.itemsize).cast("int")
                for count in (start, end - start)
            )
            return {
                f"{prefix}offset": start,
                f"{prefix}excerpt": F.substring("words", byte_offset + 1, byte_length),
            }

        doc_ids = chains.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        ).distinct()
        doc_words = words.filter(bloom_filter_condition(doc_ids)).select(
            "doc_id", "words"
        )
        salted_lookup = partial(lookup, keys_like=chains, always_salted=True)
        with_source = salted_lookup(
            chains, doc_words.withColumnRenamed("doc_id", "source_id"), "source_id"
        )
        joined = salted_lookup(
            with_source.withColumns(build_excerpt_columns("source_")).drop("words"),
            doc_words,
            "doc_id",
        )
        align = partial(
            _align_chains, seed_words=seed_words, min_words=min_words, margin=margin
        )
        return (
            joined.withColumns(build_excerpt_columns(""))
            .drop("words")
            .mapInArrow(align, f"{_SPAN_SCHEMA}, edits long, chain binary")
        )

    build_chains = partial(
        _chain_pairs, seed_words=seed_words, only_outermost=only_outermost
    )
    chains = materialize(
        anchors.mapInArrow(build_chains, f"{_SPAN_SCHEMA}, chain binary")
    )
    first_pass = materialize(align_with_margin(_INITIAL_MARGIN_WORDS, chains))
    resolved = first_pass.filter("chain IS NULL")
    unresolved = first_pass.filter("chain IS NOT NULL").drop("edits")
    passages = (
        resolved
        if unresolved.isEmpty()
        else resolved.union(align_with_margin(MARGIN_WORDS, unresolved))
    )
    passages = materialize(passages.drop("chain"))
    drop_materialized(chains, first_pass)
    return passages


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each Arrow list to a NumPy array."""
    return np.split(
        lists.flatten().to_numpy(),
        np.cumsum(lists.value_lengths().fill_null(0).to_numpy()),
    )[:-1]


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flatten_strings(pc.ascii_lower(batch["text"]))
        starts, ends = arrays.find_word_spans(data, offsets)
        offsets = starts.searchsorted(offsets)
        words = arrays.pack_ragged(
            arrays.hash_spans(data, starts, ends).astype(_INT32_DTYPE), offsets
        )
        columns = [batch["doc_id"], np.diff(offsets).astype(np.int32), words]
        yield pa.record_batch(columns, ["doc_id", "length", "words"])


def _extract_sparse_seeds(
    block: pa.RecordBatch, seed_words: int, window: int
) -> Iterator[Seeds]:
    yield Seeds(
        *_winnow_seeds(
            *arrays.unpack_ragged(block["words"], _INT32_DTYPE), seed_words, window
        )
    )


def _winnow_seeds(
    words: np.ndarray, offsets: np.ndarray, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each window's minimum hash. In repetitive text, runs of identical seeds are reduced to two per window."""
    seeds, positions = winnow_batch(words, offsets, seed_words, window)
    same_run = seeds[1:] == seeds[:-1]
    repeats = np.flatnonzero(same_run)
    doc_starts = offsets[offsets.searchsorted(positions[repeats + 1], "right") - 1]
    same_run[repeats] = (positions[repeats] - doc_starts) // window == (
        positions[repeats + 1] - doc_starts
    ) // window
    keep_mask = np.ones(len(seeds), bool)
    keep_mask[1:-1] = ~(same_run[1:] & same_run[:-1])
    return seeds[keep_mask], positions[keep_mask]


def _extract_full_length_seeds(
    block: pa.RecordBatch, min_words: int
) -> Iterator[Seeds]:
    (words, offsets), (starts, start_offsets) = (
        arrays.unpack_ragged(block[name], _INT32_DTYPE) for name in ("words", "starts")
    )
    positions = starts + np.repeat(offsets[:-1], np.diff(start_offsets))
    yield Seeds(rolling_hashes(words, min_words)[positions].view(np.int64), positions)


def _to_global_positions(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors, their global positions, and the interleaved global starts and ends of the covered spans.

    A global position stores the row index in its upper 32 bits, which keeps different documents far apart.
    """
    anchors, offsets = arrays.unpack_ragged(batch["anchors"], ANCHOR_DTYPE)
    row_bases = np.arange(len(batch)) << 32
    covered_bases = np.repeat(
        row_bases, batch["covered"].value_lengths().fill_null(0).to_numpy()
    )
    global_positions = np.repeat(row_bases, np.diff(offsets)) + anchors["position"]
    return (
        anchors,
        global_positions,
        covered_bases + batch["covered"].flatten().to_numpy(),
    )


def _find_uncovered_runs(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield starts of ``min_words`` runs that are not fully covered but have a previously seen seed in every window."""
    for batch in arrays.slice_batches(batches, "anchors"):
        anchors, global_positions, covered = _to_global_positions(batch)
        segment_offsets = arrays.run_offsets(
            np.cumsum(np.diff(global_positions, prepend=0) > window)
        )
        rows = global_positions[segment_offsets[:-1]] >> 32
        positions = anchors["position"]
        segment_starts = np.maximum(positions[segment_offsets[:-1]] - window + 1, 0)
        segment_ends = np.minimum(
            positions[segment_offsets[1:] - 1] + window - 1 + seed_words,
            batch["length"].to_numpy()[rows],
        )
        segment_idx, step = arrays.ragged_indices(
            np.maximum(segment_ends - segment_starts - min_words + 1, 0)
        )
        rows = rows[segment_idx]
        starts = segment_starts[segment_idx] + step
        global_positions = (rows << 32) + starts
        is_uncovered = (
            _next_uncovered(global_positions, covered[::2], covered[1::2])
            < global_positions + min_words
        )
        offsets = arrays.run_offsets(rows[is_uncovered])
        doc_ids = batch["doc_id"].take(rows[is_uncovered][offsets[:-1]])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "starts": arrays.pack_ragged(
                    starts[is_uncovered].astype(_INT32_DTYPE), offsets
                ),
            }
        )


def _build_span_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def _extract_bridge_seeds(
    block: pa.RecordBatch, min_words: int, seed_words: int
) -> Iterator[Seeds]:
    """Yield bridges between a block's previously seen seeds, flagging those not fully covered by passages."""
    anchors, global_positions, covered = _to_global_positions(block)
    distance_to_uncovered = (
        _next_uncovered(global_positions, covered[::2], covered[1::2])
        - global_positions
    )
    positions = word_offsets(block)[global_positions >> 32] + anchors["position"]
    sources = anchors["source_id"].copy(), anchors["source_position"].copy()
    for left, right, seeds in _pair_nearby_seeds(
        global_positions, *sources, min_words - seed_words
    ):
        starts = positions[left]
        spans = positions[right] - starts
        yield Seeds(
            seeds.view(np.int64),
            starts,
            spans,
            distance_to_uncovered[left] < spans + seed_words,
        )


def _pair_nearby_seeds(
    positions: np.ndarray,
    source_ids: np.ndarray,
    source_positions: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield index pairs of previously seen seeds within ``max_distance``, each with a distance-independent hash.

    Seeds that first occur together need no bridge, since their source document has already been aligned. Any two
    frequent lines are likely to co-occur in some unrelated text, so if the minimum seed between a pair comes from a
    third source region, the pair gets a second hash that includes that seed.
    """

    def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return arrays.mix64(
            arrays.mix64(~first.astype(np.uint64)) + second.astype(np.uint64)
        )

    def are_separate_in_source(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        distance = source_positions[second] - source_positions[first]
        return (
            (source_ids[first] != source_ids[second])
            | (distance <= 0)
            | (distance > max_distance)
        )

    seeds = hash_pair(source_ids, source_positions)
    pair_counts = (
        positions.searchsorted(positions + max_distance, "right")
        - np.arange(len(positions))
        - 1
    )
    for start in range(0, len(positions), _BRIDGE_SEED_BATCH_SIZE):
        seed_idx, step = arrays.ragged_indices(
            pair_counts[start : start + _BRIDGE_SEED_BATCH_SIZE]
        )
        left = start + seed_idx
        right = start + seed_idx + step + 1
        pair_hashes = hash_pair(seeds[left], seeds[right])
        keep_mask = are_separate_in_source(left, right)
        yield left[keep_mask], right[keep_mask], pair_hashes[keep_mask]
        # Segmented running argmin: the low byte stores the step, and the high bits reset the minimum at each left seed.
        running_min = np.minimum.accumulate(
            ((seeds[right] >> 32 << 8).view(np.int64) | step) - (seed_idx << 40)
        )
        middle = left + 1 + np.roll(running_min & 255, 1) * (step > 0)
        keep_mask = (
            (step > 0)
            & are_separate_in_source(left, middle)
            & are_separate_in_source(middle, right)
        )
        yield left[keep_mask], right[keep_mask], hash_pair(
            pair_hashes[keep_mask], seeds[middle[keep_mask]]
        )


def _next_uncovered(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the first position at or after each input position that is not covered by any span."""
    starts, ends = np.sort(starts), np.sort(ends)
    candidates = np.sort(np.concatenate([positions, ends]))
    uncovered = candidates[
        starts.searchsorted(candidates, "right")
        == ends.searchsorted(candidates, "right")
    ]
    return uncovered[uncovered.searchsorted(positions)]


def _select_outermost_anchors(
    rows: np.ndarray, positions: np.ndarray, seed_words: int
) -> np.ndarray:
    """Return the indices of the first and last anchor in each seed-length bucket, which cover those in between."""
    offsets = arrays.run_offsets(rows, positions // seed_words)
    return arrays.distinct(np.concatenate([offsets[:-1], offsets[1:] - 1]))


def _downsample_anchors(
    pair_ids: np.ndarray, x: np.ndarray, y: np.ndarray, seed_words: int
) -> np.ndarray:
    """Reduce each exact match (seeds contiguous in both texts) to the indices of its ends and a few inner anchors."""
    order = np.lexsort([x, (pair_ids << 32) + x - y])
    x, steps = x[order], np.diff(x[order])
    is_contiguous = (
        (np.diff(pair_ids[order]) == 0)
        & (steps == np.diff(y[order]))
        & (steps <= seed_words)
    )
    keep_mask = np.ones(len(order), bool)
    keep_mask[1:-1] = ~(is_contiguous[1:] & is_contiguous[:-1]) | (
        np.diff(x[:-1] // _ANCHOR_SPACING) != 0
    )
    return order[keep_mask]


def _chain_pairs(
    batches: Iterator[pa.RecordBatch], seed_words: int, only_outermost: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chain, with its word span in both texts and its interleaved document and source positions."""
    for batch in arrays.slice_batches(batches, "anchors"):
        anchors, offsets = arrays.unpack_ragged(batch["anchors"], ANCHOR_DTYPE)
        doc_ids = batch["doc_id"].to_numpy()
        rows = arrays.ragged_indices(np.diff(offsets))[0]
        indices = np.flatnonzero(anchors["source_id"] != doc_ids[rows])
        if only_outermost:
            indices = indices[
                _select_outermost_anchors(
                    rows[indices], anchors["position"][indices], seed_words
                )
            ]
        indices = indices[np.lexsort([anchors["source_id"][indices], rows[indices]])]
        id_columns = doc_ids[rows[indices]], anchors["source_id"][indices]
        x, y = (
            anchors[name][indices].astype(np.int64)
            for name in ("position", "source_position")
        )
        pair_ids = arrays.ragged_indices(np.diff(arrays.run_offsets(*id_columns)))[0]
        indices = _downsample_anchors(pair_ids, x, y, seed_words)
        members, offsets = chain_batch(pair_ids[indices], x[indices], y[indices])
        indices = indices[members]
        first, last = indices[offsets[:-1]], indices[offsets[1:] - 1]
        spans = [x[first], x[last] + seed_words, y[first], y[last] + seed_words]
        chains = arrays.pack_ragged(
            np.column_stack([x[indices], y[indices]]).astype(_INT32_DTYPE).ravel(),
            2 * offsets,
        )
        yield pa.record_batch(
            [*(ids[first] for ids in id_columns), *spans, chains],
            [*_SPAN_COLUMNS, "chain"],
        )


def _align_chains(
    batches: Iterator[pa.RecordBatch], seed_words: int, min_words: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row with ``edits`` for each passage, and a row with ``chain`` for each chain needing a wider margin."""
    for batch in arrays.slice_batches(batches, "excerpt"):
        positions, offsets = arrays.unpack_ragged(batch["chain"], _INT32_DTYPE)
        chain_ids, anchored_texts, base_offsets = (
            arrays.ragged_indices(np.diff(offsets) // 2)[0],
            [],
            [],
        )
        for prefix, anchor_positions in (
            ("", positions[::2]),
            ("source_", positions[1::2]),
        ):
            (words, bounds), base_offset = (
                arrays.unpack_ragged(batch[f"{prefix}excerpt"], _INT32_DTYPE),
                batch[f"{prefix}offset"].to_numpy(),
            )
            anchored_texts.append(
                AnchoredTexts(
                    words,
                    bounds,
                    anchor_positions + (bounds[:-1] - base_offset)[chain_ids],
                )
            )
            base_offsets += [base_offset, base_offset]
        matches, unresolved_rows = [], []
        for row, alignments in align_batch(
            *anchored_texts, chain_ids, seed_words, min_words, margin
        ):
            if alignments is None:
                unresolved_rows.append(row)
            else:
                matches += [(row, *alignment) for alignment in alignments]
        names = [*_SPAN_COLUMNS, "edits", "chain"]
        if matches:
            rows, *spans, edits = np.array(matches).T
            id_columns = [batch["doc_id"].take(rows), batch["source_id"].take(rows)]
            spans = [
                span + base_offset[rows]
                for span, base_offset in zip(spans, base_offsets)
            ]
            yield pa.record_batch(
                [*id_columns, *spans, edits, pa.nulls(len(rows), pa.binary())], names
            )
        if unresolved_rows:
            yield batch.append_column("edits", pa.nulls(len(batch), pa.int64())).select(
                names
            ).take(unresolved_rows)


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text.as_py(), *spans)
        for text, *spans in zip(texts, _to_numpy_arrays(starts), _to_numpy_arrays(ends))
    ]
    return pa.array(results, pa.struct({"text": pa.binary(), "words": pa.int64()}))


def _remove_spans(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes | None, int]:
    """Remove the given word spans and return the remaining text and the number of words removed.

    Of the two whitespace separators around a removed span, the one with more newlines is kept.
    """
    if text is None:
        return None, 0
    word_starts, word_ends = arrays.find_word_spans(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    is_removed = _build_span_mask(len(word_starts), starts, ends)
    parts, prev_stop = [], None
    for start, stop in np.flatnonzero(
        np.diff(is_removed, prepend=True, append=True)
    ).reshape(-1, 2):
        if prev_stop is not None:
            separators = (
                text[word_ends[word_idx - 1] : word_starts[word_idx]]
                for word_idx in (prev_stop, start)
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        parts.append(
            text[
                word_starts[start] if start else 0 : (
                    word_ends[stop - 1] if stop < len(is_removed) else None
                )
            ]
        )
        prev_stop = stop
    return b"".join(parts), int(is_removed.sum())
