"""Repeated strings of a fixed length in UTF-8 texts: how suffixes are dealt to buckets, and how one bucket is sorted.

Two texts that share ``LENGTH`` bytes also share the anchor of that window: its
sequence of ``GRAM`` bytes with the smallest hash. Suffixes are therefore dealt
to buckets by the anchor of their first ``LENGTH`` bytes, and equal windows
always meet in one bucket.

A bucket is sorted by itself. The first bytes order most suffixes. Those that
tie are compared by the ranks of sampled positions: the sample is a difference
cover, so for any two suffixes there is a small distance after which both stand
on a sampled position, and one look at two ranks settles their order. Memory
for a bucket is a small multiple of its text, however long the ties are.
"""

from __future__ import annotations

import numpy as np

LENGTH = 50
GRAM = 16
#: Anchors are chosen among the grams that start at this many places of a window.
PLACES = LENGTH - GRAM + 1
CHUNK = 1 << 22

#: Every distance modulo 13 is a difference of two of these numbers.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Bytes by which suffixes and sampled positions are ordered first, in words of 8.
HEAD = 32

MIX, FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _common_steps() -> np.ndarray:
    """For two places modulo ``PERIOD``, the first step from ``HEAD - PERIOD + 1`` on that leads both to the cover."""
    places, steps = np.arange(PERIOD), np.arange(HEAD - PERIOD + 1, HEAD + 1)
    sampled = np.isin((places[:, None] + steps) % PERIOD, COVER)
    return steps[(sampled[:, None] & sampled[None]).argmax(axis=2)]


STEPS = _common_steps()


def words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, in the order of the bytes; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    found = np.empty(len(text), dtype=np.uint64)
    for shift in range(8):
        own = found[shift::8]
        own[:] = padded[shift : shift + 8 * len(own)].view(">u8")
    return found


def anchored_runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor: document, first and last start, and the anchor's hash.

    ``text`` holds the documents one after the other, and ``ends`` where each
    ends. No window crosses a border.
    """
    found = [[np.empty(0, dtype=np.int64)] * 3 + [np.empty(0, dtype=np.uint64)]]
    begins = np.concatenate([[0], ends[:-1]])
    for start in range(0, len(text) - LENGTH + 1, CHUNK):
        word = words(text[start : start + CHUNK + LENGTH - 1])
        n = len(word) - GRAM + 1
        value = word[:n] * MIX
        value ^= value >> np.uint64(29)
        value = (value + word[GRAM - 8 : GRAM - 8 + n]) * FINISH
        value ^= value >> np.uint64(32)
        place, least, span = np.arange(n, dtype=np.int32), value, 1
        while span < PLACES:  # the first smallest value of every window, by doubling
            step = min(span, PLACES - span)
            later = least[step:] < least[:-step]
            least = np.where(later, least[step:], least[:-step])
            place = np.where(later, place[step:], place[:-step])
            span += step
        fresh = np.flatnonzero(place[1:] != place[:-1]) + 1
        inside = begins[np.searchsorted(begins, start) : np.searchsorted(begins, start + len(place))] - start
        first = np.unique(np.concatenate([[0], fresh, inside]))
        last = np.append(first[1:], len(place)) - 1 + start
        owner = np.searchsorted(ends, first + start, side="right")
        last = np.minimum(last, ends[owner] - LENGTH)
        kept = last >= first + start
        found.append([owner[kept], first[kept] + start, last[kept], least[first[kept]]])
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_head(word: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by their first ``HEAD`` bytes, and which of them differ from the one before."""
    keys = [word[places + shift] for shift in range(0, HEAD, 8)]
    order = np.lexsort(keys[::-1])
    differs = np.ones(len(order), dtype=bool)
    differs[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    return places[order], differs


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the suffixes there, and which of them differ from the one before in their first ``LENGTH`` bytes."""
    word = words(np.concatenate([text, np.zeros(2 * HEAD, dtype=np.uint8)]))
    order, differs = _by_head(word, starts)
    group = np.cumsum(differs)
    tied = np.flatnonzero(~differs | ~np.append(differs[1:], True))
    if len(tied):
        sample, fresh = _by_head(word, np.flatnonzero(np.isin(np.arange(len(text) + HEAD) % PERIOD, COVER)))
        rank = np.zeros(len(text) + HEAD, dtype=np.int32)
        rank[sample] = np.cumsum(fresh)
        group = group[tied]
        while len(tied):  # each group is parted by its first suffix, all groups at once
            own = order[tied]
            begins = np.flatnonzero(np.diff(group, prepend=-1))
            pivot = np.repeat(own[begins], np.diff(np.append(begins, len(own))))
            step = STEPS[own % PERIOD, pivot % PERIOD]
            side = np.sign(rank[own + step] - rank[pivot + step])
            parted = np.lexsort((side, group))
            order[tied], side = own[parted], side[parted]
            group = np.cumsum((np.diff(group, prepend=-1) != 0) | (np.diff(side, prepend=2) != 0))
            open_groups = (side != 0) & (np.bincount(group)[group] > 1)
            tied, group = tied[open_groups], group[open_groups]
    far = np.zeros(len(order), dtype=bool)
    for shift in (*range(HEAD, LENGTH - 7, 8), LENGTH - 8):
        far[1:] |= word[order[1:] + shift] != word[order[:-1] + shift]
    return order, differs | far


def starts_elsewhere(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each start, whether its window also starts in a text of a smaller owner."""
    if not len(starts):
        return np.zeros(0, dtype=bool)
    by_place = np.zeros(len(text), dtype=np.int64)
    by_place[starts] = np.arange(len(starts))
    order, differs = sort_suffixes(text, starts)
    member = by_place[order]
    begins = np.flatnonzero(differs)
    least = np.minimum.reduceat(owners[member], begins)
    found = np.empty(len(starts), dtype=bool)
    found[member] = owners[member] > np.repeat(least, np.diff(np.append(begins, len(order))))
    return found
