"""Compute an anchor symbol for each window of a word sequence using recompression.

Each round rewrites a sequence of symbols. Run compression replaces every maximal run of one symbol
with a new symbol. Pair compression partitions the symbols into left and right sets and replaces
every adjacent left-right pair. Symbol ids and sides are derived from content hashes, so they are
consistent across all tasks in a cluster without a shared dictionary.

Only the first and last symbols of a window can merge with symbols outside it. Excluding those in
each round leaves interior symbols that depend only on the window's words. The highest-ranked one
across all rounds is the window's anchor, so identical windows have the same anchor at any position.
Longer symbols rank higher until they are long enough to be rare. Beyond that, symbols from earlier
rounds rank higher, because they need less context and so are shared by more windows.

Based on A. Jez, "Recompression: a simple and powerful technique for word equations", JACM 2016.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

# Compress runs only every Nth round: they are rare in prose, and a run round trims both ends of
# every window.
RUN_ROUND_INTERVAL = 8
ANCHOR_WORDS = 8
# Rank layout: one byte for the symbol's length (capped at ``ANCHOR_WORDS``), one for its round,
# and six from its hash.
LENGTH_SHIFT, ROUND_SHIFT = 56, 48
# Multipliers from the SplitMix64 finaliser.
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


class _RoundResult(NamedTuple):
    """New symbol hashes, and whether each old symbol starts a new one or can merge left/right."""

    names: np.ndarray
    opens: np.ndarray
    leans_left: np.ndarray | bool
    leans_right: np.ndarray | bool


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def _compress_runs(symbols: np.ndarray) -> _RoundResult:
    is_start = np.concatenate(([True], symbols[1:] != symbols[:-1]))
    run_lengths = np.diff(np.flatnonzero(is_start), append=len(symbols)).astype(
        np.uint64
    )
    new_symbols = symbols[is_start]
    is_run = run_lengths > 1
    new_symbols[is_run] = _mix_hash(
        _mix_hash(new_symbols[is_run]) + run_lengths[is_run]
    )
    return _RoundResult(new_symbols, is_start, True, True)


def _compress_pairs(symbols: np.ndarray, level: int) -> _RoundResult:
    is_left = _mix_hash(symbols + level) >> 63 == 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    new_symbols = symbols.copy()
    is_start = np.ones(len(symbols), bool)
    new_symbols[pair_starts] = _mix_hash(
        _mix_hash(symbols[pair_starts]) + symbols[pair_starts + 1]
    )
    is_start[pair_starts + 1] = False
    return _RoundResult(new_symbols[is_start], is_start, ~is_left, is_left)


def window_anchors(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window of ``width`` symbols at each offset in ``starts``.

    ``symbols`` holds unsigned 64-bit word hashes. It may contain several concatenated texts,
    because an anchor does not depend on anything outside its window.
    """
    anchors, best_ranks = np.zeros(len(starts), np.uint64), np.zeros(
        len(starts), np.uint64
    )
    active_windows, first, last = np.arange(len(starts)), starts, starts + width - 1
    word_offsets = np.arange(len(symbols) + 1, dtype=np.uint64)
    ranks = np.zeros(len(symbols), np.uint64)
    for level in count():
        if not len(active_windows):
            break
        length_bits = np.minimum(np.diff(word_offsets), ANCHOR_WORDS) << LENGTH_SHIFT
        level_ranks = (
            length_bits
            | max(255 - level, 0) << ROUND_SHIFT
            | symbols >> (64 - ROUND_SHIFT)
        )
        # Checking the window's ends is enough: a symbol inherits the best rank of its children,
        # and every interior symbol eventually becomes part of a first or last symbol.
        ranks = np.maximum(ranks, level_ranks)
        best_ranks = np.maximum(best_ranks, np.maximum(ranks[first], ranks[last]))

        result = (
            _compress_pairs(symbols, level)
            if level % RUN_ROUND_INTERVAL
            else _compress_runs(symbols)
        )
        parent = np.cumsum(result.opens) - 1
        first, last = (parent + result.leans_left)[first], (
            parent - result.leans_right
        )[last]
        symbols = result.names
        word_offsets = word_offsets[np.append(result.opens, True)]
        ranks = np.maximum.reduceat(ranks, np.flatnonzero(result.opens))

        has_interior = first <= last
        if not has_interior.all():
            anchors[active_windows] = best_ranks
            active_windows, first, last, best_ranks = (
                a[has_interior] for a in (active_windows, first, last, best_ranks)
            )
    return anchors.view(np.int64)
