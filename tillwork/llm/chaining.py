"""Collinear chaining of the seeds shared by two texts, and word-level alignment of each chain.

An *anchor* ``(x, y)`` is a seed match starting at word ``x`` of the query text and word ``y`` of the source text.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwork.llm import arrays

Anchor = tuple[int, int]

# Chaining score per anchor. It offsets a preceding gap of this many words, summed over both texts.
ANCHOR_SCORE = 200
# Penalty per edited word. An alignment's score (length minus penalties) cannot be negative, so 80% of words must match.
EDIT_COST = 5
# An alignment ends where its score would drop more than this below its best score.
X_DROP_THRESHOLD = 20
# An alignment is extended at most this many words beyond an anchor.
MARGIN_WORDS = 128


class Alignment(NamedTuple):
    """An alignment of query words ``start`` to ``end`` with a source span, using ``edits`` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def score(self) -> int:
        return (
            min(self.end - self.start, self.source_end - self.source_start)
            - EDIT_COST * self.edits
        )


class AnchoredTexts(NamedTuple):
    """One side of a batch of chains: each chain's ``words`` as a ragged array, with anchor positions in ``places``."""

    words: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


def chain(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition anchors into collinear chains, yielding the highest-scoring chain first.

    A chain scores ``ANCHOR_SCORE`` per anchor, minus the word distance between consecutive anchors in both texts. This
    gap cost separates into one term per endpoint, so an anchor's best predecessor is a prefix maximum over the source
    positions, which a Fenwick tree finds in logarithmic time.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    rank = {
        y: position for position, y in enumerate(sorted({y for _, y in anchors}), 1)
    }
    tree = [(0, -1)] * (len(rank) + 1)
    scores, predecessors = [], []
    for index, (x, y) in enumerate(anchors):
        best, node = (x + y, -1), rank[y] - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        scores.append(ANCHOR_SCORE + best[0] - x - y)
        predecessors.append(best[1])
        candidate = (ANCHOR_SCORE + best[0], index)
        node = rank[y]
        while node < len(tree):
            tree[node] = max(tree[node], candidate)
            node += node & -node

    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        members = []
        while index in unused:
            unused.remove(index)
            members.append(anchors[index])
            index = predecessors[index]
        if members:
            yield members[::-1]


def chain_batch(
    pair_ids: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``chain`` to a batch of text pairs and return each chain's anchor indices as a ragged array."""
    order = np.lexsort([-y, pair_ids << 32 | x])
    x = x[order]
    y = y[order]
    offsets = arrays.run_offsets(pair_ids[order])
    # Fast path: collinear anchors whose gap costs are all below ANCHOR_SCORE already form a single chain.
    steps = np.diff(x, prepend=0)
    source_steps = np.diff(y, prepend=0)
    extends_chain = (
        (steps > 0) & (source_steps > 0) & (steps + source_steps < ANCHOR_SCORE)
    )
    extends_chain[offsets[:-1]] = True
    chain_offsets = offsets.tolist()
    for pair in arrays.distinct(
        offsets.searchsorted(np.flatnonzero(~extends_chain), "right")
    ).tolist():
        start = chain_offsets[pair - 1]
        stop = chain_offsets[pair]
        index_by_anchor = dict(
            zip(
                zip(x[start:stop].tolist(), y[start:stop].tolist()),
                order[start:stop].tolist(),
            )
        )
        chained_indices = []
        for members in chain(list(index_by_anchor)):
            chained_indices += map(index_by_anchor.get, members)
            chain_offsets.append(start + len(chained_indices))
        order[start:stop] = chained_indices
    return order, arrays.distinct(np.array(chain_offsets))


def align(
    query: list[int], source: list[int], anchors: Sequence[Anchor], seed_words: int
) -> Iterator[Alignment]:
    """Yield the alignments of a single chain using ``align_batch``."""
    positions = np.array(anchors, np.int64).reshape(-1, 2).T
    sides = (
        AnchoredTexts(np.array(text), np.array([0, len(text)]), pos)
        for text, pos in zip((query, source), positions)
    )
    for _, alignments in align_batch(
        *sides, np.zeros(len(anchors), np.int64), seed_words
    ):
        yield from alignments


def align_batch(
    query: AnchoredTexts,
    source: AnchoredTexts,
    chains: np.ndarray,
    seed_words: int,
    min_words: int = 0,
    margin: int = MARGIN_WORDS,
) -> Iterator[tuple[int, list[Alignment] | None]]:
    """Yield chain IDs with their alignments of at least ``min_words``. ``chains`` holds each anchor's chain ID, ascending.

    Gaps between anchors are aligned exactly. A chain is split at any gap that needs too many edits, or that is wider
    than the extensions from both sides, since aligning it would take quadratic time.

    The texts may be truncated ``margin`` words beyond their chains. If a chain's alignments depend on words past that
    point, None is yielded in place of the alignments.
    """
    chains, x, y, lengths = _find_exact_runs(query, source, chains, seed_words)
    left = _extend_alignments(query, source, chains, x, y, -1, margin)
    right = _extend_alignments(
        query, source, chains, x + lengths, y + lengths, 1, margin
    )
    offsets = arrays.run_offsets(chains)
    chain_starts = offsets[:-1]
    counts = np.diff(offsets)
    max_lengths = np.maximum.reduceat(
        x + lengths + right[0], chain_starts
    ) - np.minimum.reduceat(x - left[0], chain_starts)
    is_candidate = (max_lengths >= min_words) | (
        np.maximum.reduceat(left[3] | right[3], chain_starts) > 0
    )
    runs = np.vstack(
        [x - query.offsets[chains], y - source.offsets[chains], lengths, left, right]
    ).T
    runs = runs[np.repeat(is_candidate, counts)]
    bounds = pairwise(arrays.lengths_to_offsets(counts[is_candidate]).tolist())
    for chain_id, (start, stop) in zip(
        chains[chain_starts[is_candidate]].tolist(), bounds
    ):
        texts = (side.words[side.offsets[chain_id] :] for side in (query, source))
        yield chain_id, _merge_runs(
            *texts, runs[start:stop].tolist(), seed_words, min_words
        )


def edit_distance(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the Levenshtein distance between two sequences with the bit-parallel algorithm (Myers, JACM 1999)."""
    if first == second:
        return 0
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    # Bit i of v_pos / v_neg marks a vertical delta of +1 / -1 from row i to row i + 1 of the current column.
    full_mask = (1 << len(first)) - 1
    v_pos, v_neg = full_mask, 0
    for word in second:
        equal = match_masks.get(word, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def _find_exact_runs(
    query: AnchoredTexts, source: AnchoredTexts, chains: np.ndarray, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Merge anchors into exact-match runs and return each run's chain ID, query and source positions, and length."""

    def spans_match(x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            _count_matching_words(query.words, source.words, x, y, lengths, 1)
            == lengths
        )

    is_match = spans_match(
        query.places, source.places, np.full(len(chains), seed_words)
    )
    chains = chains[is_match]
    x = query.places[is_match]
    y = source.places[is_match]
    steps = np.diff(x)
    candidates = np.flatnonzero(
        (np.diff(chains) == 0)
        & (steps == np.diff(y))
        & (steps <= 2 * MARGIN_WORDS + seed_words)
    )
    is_boundary = np.ones(len(x) + 1, bool)
    is_boundary[candidates + 1] = ~spans_match(
        x[candidates] + seed_words, y[candidates] + seed_words, steps[candidates]
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        chains[is_first],
        x[is_first],
        y[is_first],
        x[is_last] + seed_words - x[is_first],
    )


def _merge_runs(
    query: np.ndarray,
    source: np.ndarray,
    runs: list[list[int]],
    seed_words: int,
    min_words: int,
) -> list[Alignment] | None:
    """Merge a chain's exact runs and their extensions into alignments. Return None if a required extension is truncated."""
    alignments, current = [], None
    for (
        x,
        y,
        length,
        left_len,
        source_left_len,
        left_edits,
        is_truncated,
        *right_extension,
    ) in runs:
        if current and (
            extended := _extend_across_gap(current, query, source, x, y, seed_words)
        ):
            current = Alignment(
                current.start,
                x + length,
                current.source_start,
                y + length,
                extended.edits,
            )
            alignments[-1] = current, right_extension
        elif is_truncated:
            return None
        else:
            current = Alignment(
                x - left_len, x + length, y - source_left_len, y + length, left_edits
            )
            alignments.append((current, right_extension))
    if any(is_truncated for _, (*_, is_truncated) in alignments):
        return None
    return [
        Alignment(
            start,
            end + right_len,
            source_start,
            source_end + source_right_len,
            edits + right_edits,
        )
        for (start, end, source_start, source_end, edits), (
            right_len,
            source_right_len,
            right_edits,
            _,
        ) in alignments
        if end + right_len - start >= min_words
    ]


def _extend_across_gap(
    current: Alignment,
    query: np.ndarray,
    source: np.ndarray,
    x: int,
    y: int,
    seed_words: int,
) -> Alignment | None:
    """Extend the alignment to the end of the next anchor. Return None if the gap is too wide or needs too many edits."""
    if max(x - current.end, y - current.source_end) > 2 * MARGIN_WORDS:
        return None
    extended = Alignment(
        current.start,
        x + seed_words,
        current.source_start,
        y + seed_words,
        current.edits,
    )
    max_edits = (extended.score - max(0, current.score - X_DROP_THRESHOLD)) // EDIT_COST
    query_gap = query[current.end : extended.end].tolist()
    source_gap = source[current.source_end : extended.source_end].tolist()
    # Only words present on both sides can match. This lower bound on edits rejects most gaps without aligning them.
    if (
        max(len(query_gap), len(source_gap))
        - sum(map(set(query_gap).__contains__, source_gap))
        > max_edits
    ):
        return None
    edits = edit_distance(query_gap, source_gap)
    return (
        extended._replace(edits=current.edits + edits) if edits <= max_edits else None
    )


def _count_matching_words(
    query: np.ndarray,
    source: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words in ``direction`` from each pair of positions, up to its limit."""
    counts = (query.take(x, mode="clip") == source.take(y, mode="clip")).astype(
        np.int64
    )
    active = np.flatnonzero((counts > 0) & (limits > 1))
    num_compared = 1
    while len(active):
        width = min(4 * num_compared, 16)
        steps = direction * np.arange(num_compared, num_compared + width)
        is_match = query.take(x[active, None] + steps, mode="clip") == source.take(
            y[active, None] + steps, mode="clip"
        )
        counts[active] += np.where(is_match.all(axis=1), width, is_match.argmin(axis=1))
        num_compared += width
        active = active[
            (counts[active] == num_compared) & (limits[active] > num_compared)
        ]
    return np.minimum(counts, limits)


def _extend_alignments(
    query: AnchoredTexts,
    source: AnchoredTexts,
    chains: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    direction: int,
    margin: int,
) -> np.ndarray:
    """Find the best-scoring X-drop extension from each pair of positions (Zhang, Schwartz, Wagner and Miller, 2000).

    For each edit count, only the furthest-reaching point on each diagonal is tracked. The four result rows are the query
    length, source length, edit count, and whether the search reached a point where a text may have been truncated.
    """
    edges = chains + (direction > 0)
    max_len, source_max_len = (
        np.minimum(abs(side.offsets[edges] - pos), MARGIN_WORDS)
        for side, pos in ((query, x), (source, y))
    )
    x, y = x - (direction < 0), y - (direction < 0)
    best = np.zeros((4, len(x)), np.int64)
    best_scores = np.zeros(len(x), np.int16)
    # One row per diagonal and one column per active search; -1 marks a pruned diagonal.
    active = np.arange(len(x))
    furthest = np.zeros((1, len(x)), np.int16)
    edits = 0
    while len(active):
        is_tracked = furthest >= 0
        row, column = np.nonzero(is_tracked)
        search = active[column]
        diagonal = row - edits
        reached = furthest[is_tracked].astype(np.int64)
        limit = np.minimum(max_len[search], source_max_len[search] + diagonal)
        positions = x[search] + direction * reached, y[search] + direction * (
            reached - diagonal
        )
        reached += _count_matching_words(
            query.words, source.words, *positions, limit - reached, direction
        )
        at_limit = np.flatnonzero(reached == limit)
        for length, bounds in (
            (reached[at_limit], max_len),
            (reached[at_limit] - diagonal[at_limit], source_max_len),
        ):
            best[
                3,
                search[
                    at_limit[
                        (length == bounds[search[at_limit]])
                        & (margin <= length)
                        & (length < MARGIN_WORDS)
                    ]
                ],
            ] = 1

        scores = np.full(furthest.shape, -X_DROP_THRESHOLD, np.int16)
        furthest[is_tracked], scores[is_tracked] = (
            reached,
            reached - np.maximum(diagonal, 0) - EDIT_COST * edits,
        )
        running_max = np.maximum(np.maximum.accumulate(scores), best_scores[active])
        improved = np.flatnonzero(running_max[-1] > best_scores[active])
        best_row = scores[:, improved].argmax(axis=0)
        best[:2, active[improved]] = furthest[best_row, improved], furthest[
            best_row, improved
        ] - (best_row - edits)
        best[2, active[improved]], best_scores[active] = edits, running_max[-1]

        can_extend = scores > running_max - X_DROP_THRESHOLD
        can_extend[row[at_limit], column[at_limit]] = False
        next_furthest = np.full((len(furthest) + 2, len(active)), -1, np.int16)
        next_furthest[:-2], advanced = np.where(can_extend, furthest, -1), np.where(
            can_extend, furthest + 1, -1
        )
        for neighbours in (next_furthest[1:-1], next_furthest[2:]):
            np.maximum(neighbours, advanced, out=neighbours)
        is_active = can_extend.any(axis=0)
        active = active[is_active]
        furthest = next_furthest.compress(is_active, axis=1)
        edits = edits + 1
    return best
