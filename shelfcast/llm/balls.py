"""Metric trees of small vectors, built from the middle outwards, and the search for each vector's nearest entry.

Anchors are chosen first: each new one is the vector farthest from its anchor,
and it takes over the vectors that lie nearer to it. By the triangle inequality
only those beyond half the distance between two anchors can change sides. Pairs
of anchors are then merged upwards into balls, and large anchors are divided
downwards in the same way. Every ball knows its centre, its radius and the sum
and number of its vectors.

A search starts at the root with all entries as candidates. A ball hands on to
its parts only the entries that can still be the nearest of one of its vectors.
A ball with one candidate left belongs to it as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Anchors with more vectors than this are divided again.
LEAF_VECTORS = 256


@dataclass
class Balls:
    """The balls of one tree or of several; ``order`` lists the vectors so that each ball's stand together."""

    order: np.ndarray  # vectors, tree after tree
    spans: np.ndarray  # for each ball: tree, start and end in ``order``, left and right part (-1: none)
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray  # for each ball: number of vectors, then the sum of each component


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.sqrt(np.einsum("nd,nd->n", gap, gap))


def _anchors(points: np.ndarray) -> np.ndarray:
    """Number of the anchor of each vector; about the square root of their number are chosen."""
    owner, pivots = np.zeros(len(points), dtype=np.int64), [points[0]]
    reach = _distances(points, points[0])
    for new in range(1, int(np.ceil(np.sqrt(len(points))))):
        far = int(reach.argmax())
        if reach[far] == 0:
            break
        between = _distances(np.array(pivots), points[far])
        unsettled = np.flatnonzero(reach > between[owner] / 2)
        nearer = _distances(points[unsettled], points[far])
        won = nearer < reach[unsettled]
        owner[unsettled[won]], reach[unsettled[won]] = new, nearer[won]
        pivots.append(points[far])
    return owner


def _merged(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Centres and radii of the balls around pairs of balls, each given as (centres, radii, sizes)."""
    (p, r, n), (q, s, m) = one, other
    gap = q - p
    apart, share = np.sqrt((gap * gap).sum(axis=-1)), m / (n + m)
    return p + gap * share[..., None], np.maximum(apart * share + r, apart * (1 - share) + s)


def _grow(points: np.ndarray, members: np.ndarray, balls: list) -> int:
    """Adds the balls of ``members`` and returns the number of the topmost; a ball is (members or None, left, right, centre, radius)."""
    owner = _anchors(points[members])
    groups = [members[owner == k] for k in range(owner.max() + 1)]
    tops = []
    for group in groups:
        if len(groups) > 1 and len(group) > LEAF_VECTORS:
            tops.append(_grow(points, group, balls))
        elif len(group):
            centre = points[group].mean(axis=0)
            balls.append((group, -1, -1, centre, _distances(points[group], centre).max()))
            tops.append(len(balls) - 1)
    sizes = np.array([_size(balls, t) for t in tops], dtype=np.float64)
    centres, radii = np.array([balls[t][3] for t in tops]), np.array([balls[t][4] for t in tops])
    cost = _merged((centres[:, None], radii[:, None], sizes[:, None]), (centres, radii, sizes))[1]
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(tops) - 1):
        i, j = divmod(int(cost.argmin()), len(tops))
        centres[i], radii[i] = _merged((centres[i], radii[i], sizes[i]), (centres[j], radii[j], sizes[j]))
        balls.append((None, tops[i], tops[j], centres[i].copy(), radii[i]))
        tops[i], sizes[i] = len(balls) - 1, sizes[i] + sizes[j]
        cost[j], cost[:, j] = np.inf, np.inf
        cost[i] = np.where(np.isfinite(cost[i]), _merged((centres[i], radii[i], sizes[i]), (centres, radii, sizes))[1], np.inf)
        cost[:, i] = cost[i]
    return tops[i] if len(tops) > 1 else tops[0]


def _size(balls: list, top: int) -> int:
    members, left, right, _, _ = balls[top]
    return len(members) if members is not None else _size(balls, left) + _size(balls, right)


def build(parts: np.ndarray) -> Balls:
    """One tree for each part: ``parts`` holds integers by part, vector and component."""
    order, spans, centres, radii, sums = [], [], [], [], []
    for tree, points in enumerate(parts):
        balls: list = []
        pending = [(_grow(points.astype(np.float64), np.arange(len(points)), balls), -1, 0)]
        start = tree * len(points)
        while pending:  # left part before right, so that the vectors of a ball stand together
            top, parent, side = pending.pop()
            members, left, right, centre, radius = balls[top]
            place = len(spans)
            if parent >= 0:
                spans[parent][side] = place
            size = _size(balls, top)
            spans.append([tree, start, start + size, -1, -1])
            centres.append(centre)
            radii.append(radius)
            if members is None:
                pending += [(right, place, 4), (left, place, 3)]
            else:
                order.append(members)
                start += size
        # Sums of all balls of the tree from running totals over its order.
        own = np.concatenate(order)[tree * len(points) :]
        totals = np.zeros((len(points) + 1, 1 + points.shape[1]), dtype=np.int64)
        totals[1:, 0], totals[1:, 1:] = np.arange(1, len(points) + 1), np.cumsum(points[own], axis=0)
        ends = np.array([s[1:3] for s in spans[len(sums) :]]) - tree * len(points)
        sums += list(totals[ends[:, 1]] - totals[ends[:, 0]])
    return Balls(np.concatenate(order), np.array(spans), np.array(centres), np.array(radii), np.array(sums))


def nearest_entries(parts: np.ndarray, balls: Balls, books: np.ndarray, each: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry for whole balls and for single vectors: the one with the smaller number if equally near.

    ``books`` holds the entries by part, entry and component. Returns the balls
    that one entry owns, those entries, the other vectors as places in the
    order, and their entries. With ``each``, balls are opened into their vectors.
    """
    trees = len(parts)
    entries = books.astype(np.float64)
    between = np.sqrt(((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3))
    ball = np.flatnonzero((balls.spans[:, 1] == balls.spans[:, 0].astype(np.int64) * parts.shape[1]) & (balls.spans[:, 2] - balls.spans[:, 1] == parts.shape[1]))
    ball = ball[np.unique(balls.spans[ball, 0], return_index=True)[1]]  # the roots
    able = np.ones((trees, books.shape[1]), dtype=bool)
    owned, owners, open_balls, open_able = [], [], [], []
    while len(ball):
        tree = balls.spans[ball, 0]
        squares = ((entries[tree] - balls.centres[ball][:, None]) ** 2).sum(axis=2)
        best = np.where(able, squares, np.inf).argmin(axis=1)
        least = squares[np.arange(len(ball)), best]
        # An entry is out if the whole ball lies on the best one's side of the border between the two.
        slack = 2 * (balls.radii[ball] + 1e-6)[:, None] * between[tree, best] + 1e-9 * squares
        able = able & (squares - least[:, None] <= slack)
        alone = able.sum(axis=1) == 1
        owned.append(ball[alone])
        owners.append(best[alone])
        leaf = ~alone & (balls.spans[ball, 3] < 0)
        open_balls.append(ball[leaf])
        open_able.append(able[leaf])
        inner = ~alone & ~leaf
        ball, able = balls.spans[ball[inner], 3:].ravel(), np.repeat(able[inner], 2, axis=0)
    owned, owners = np.concatenate(owned), np.concatenate(owners)
    places, found = _search_leaves(parts, balls, books, np.concatenate(open_balls), np.concatenate(open_able))
    if each:
        sizes = balls.spans[owned, 2] - balls.spans[owned, 1]
        places, found = np.concatenate([places, _ranges(balls.spans[owned, 1], sizes)]), np.concatenate([found, np.repeat(owners, sizes)])
        owned, owners = owned[:0], owners[:0]
    return owned, owners, places, found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _search_leaves(parts: np.ndarray, balls: Balls, books: np.ndarray, leaf: np.ndarray, able: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compares the vectors of each leaf with its remaining candidates, exactly: all products stay below 2^53."""
    sizes, entries = balls.spans[leaf, 2] - balls.spans[leaf, 1], books.astype(np.float64)
    squares, points = (entries * entries).sum(axis=2), parts.astype(np.float64)
    found = [np.empty(0, dtype=np.int64)]
    for (tree, start, end), may in zip(balls.spans[leaf, :3], able):
        choice = np.flatnonzero(may)
        own = points[tree, balls.order[start:end]]
        found.append(choice[(squares[tree, choice] - 2 * (own @ entries[tree, choice].T)).argmin(axis=1)])
    return _ranges(balls.spans[leaf, 1], sizes), np.concatenate(found)
