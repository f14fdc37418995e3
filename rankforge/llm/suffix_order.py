"""Suffix sorting in bounded memory with a difference cover.

The cover fixes residues modulo PERIOD such that any two positions i and j have a small step d for
which i + d and j + d both lie on covered residues. Only covered positions are ranked up front;
then one block of suffixes at a time is sorted by its first bytes, and suffixes that tie there
are told apart by the ranks of the covered positions just behind them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 7
COVER = (0, 1, 3)
#: Suffixes sorted at a time.
BLOCK = 1 << 20

_STEP = [[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)]


def leading_bytes(text: np.ndarray, beyond: int) -> np.ndarray:
    """The next eight bytes of every position as one ordered number; zeros follow the text."""
    keys = np.concatenate([text, np.zeros(beyond + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        keys = (keys[:-width] << np.uint64(8 * width)) | keys[width:]
    return keys


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
    return ranks


def cover_ranks(keys: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Rank of each covered suffix by at least its first ``depth`` bytes; 0 elsewhere and at the end."""
    covered = np.isin(np.arange(PERIOD), COVER)
    sample = np.flatnonzero(np.resize(covered, length + PERIOD))
    ranks = np.zeros(length + 4 * depth + 2 * PERIOD, np.int64)
    known = PERIOD
    ranks[sample] = _dense_ranks(keys[sample] >> np.uint64(8))
    while known < depth:
        ranks[sample] = _dense_ranks(ranks[sample] * (len(sample) + 1) + ranks[sample + known])
        known *= 2
    return ranks


def _break_ties(positions: np.ndarray, group: np.ndarray, ranks: np.ndarray, top: int) -> np.ndarray:
    """Count, for each suffix, the smaller suffixes of its own tie group."""
    smaller = np.zeros(len(positions), np.int64)
    residue = positions % PERIOD
    members = [np.flatnonzero(residue == r) for r in range(PERIOD)]
    for a, own in enumerate(members):
        for b, other in enumerate(members):
            if len(own) and len(other):
                step = _STEP[a][b]
                against = np.sort(group[other] * top + ranks[positions[other] + step])
                base = group[own] * top
                smaller[own] += np.searchsorted(against, base + ranks[positions[own] + step]) - np.searchsorted(against, base)
    return smaller


def sorted_suffixes(text: np.ndarray, positions: np.ndarray, depth: int, block: int = BLOCK) -> Iterator[np.ndarray]:
    """Yield ``positions`` in the order of their suffixes, compared over ``depth`` bytes at least.

    Each array is one block; suffixes with the same first ``depth`` bytes never span two blocks
    and stand next to each other.
    """
    if not len(positions):
        return
    keys = leading_bytes(text, depth + PERIOD)
    ranks = cover_ranks(keys, len(text), depth)
    top = int(ranks.max()) + 1
    lead = keys[positions]
    splitters = np.unique(np.sort(lead[:: max(1, len(lead) // 4096)])[:: max(1, 4096 * block // len(lead))])
    block_of = np.searchsorted(splitters, lead, "right")
    by_block = np.argsort(block_of, kind="stable")
    ends = np.cumsum(np.bincount(block_of))
    for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        if start == end:
            continue
        own = positions[by_block[start:end]]
        own = own[np.argsort(keys[own])]
        lead = keys[own]
        new = np.append(True, lead[1:] != lead[:-1])
        group = np.cumsum(new) - 1
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if len(tied):
            smaller = _break_ties(own[tied], group[tied], ranks, top)
            own[tied] = own[tied][np.lexsort((smaller, group[tied]))]
        yield own


def same_start(keys: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix of a sorted block begins with the same ``size`` bytes as the one before."""
    same = np.ones(len(order), bool)
    same[0] = False
    for at in [*range(0, size - 8, 8), size - 8]:
        part = keys[order + at]
        same[1:] &= part[1:] == part[:-1]
    return same
