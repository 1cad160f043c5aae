"""Cover trees over many small point sets at once, for assigning points to their nearest centre.

A node holds points within a radius of one of them; its children cover these with balls of at most
half its level's radius. The points of a node lie next to each other in the tree's order, so
their sum is the difference of two cumulative sums. If one centre is nearer to a node's middle than
all others by more than its diameter, it is the nearest for every point below, and the
whole subtree is assigned without looking at them. Other nodes pass the question to their
children, and only the points of undecided leaves are compared one by one.
"""

from __future__ import annotations

import numpy as np

#: Points of a node that isn't divided further.
LEAF = 16
NODE = np.dtype([("part", "i4"), ("start", "i4"), ("end", "i4"), ("middle", "i4"), ("radius", "f8"), ("child", "i4"),
                 ("children", "i4")])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, nodes) of one tree for each of the sets in ``points`` (sets, points, components).

    ``order`` names points by their place in the flattened sets. Parents come before children.
    """
    sets, size, width = points.shape
    flat = points.reshape(-1, width).astype(np.float64)
    order = np.arange(sets * size, dtype=np.int32)
    roots = np.zeros(sets, NODE)
    roots["part"], roots["start"] = np.arange(sets), np.arange(sets) * size
    roots["end"], roots["middle"] = roots["start"] + size, roots["start"]
    away = ((flat - np.repeat(flat[roots["middle"]], size, axis=0)) ** 2).sum(axis=1).reshape(sets, size)
    roots["radius"] = np.sqrt(away.max(axis=1))
    levels, cover = [roots], roots["radius"].copy()
    while True:
        level = levels[-1]
        split = np.flatnonzero((level["end"] - level["start"] > LEAF) & (level["radius"] > 0))
        if not len(split):
            return order, np.concatenate(levels)
        cover /= 2
        places = ranges(level["start"][split], level["end"][split])
        owner = np.repeat(split, (level["end"] - level["start"])[split])
        child, away, middles = np.empty(len(places), np.int64), np.empty(len(places)), []
        left, limit, turn = np.arange(len(places)), cover[level["part"][owner]] ** 2, 0
        while len(left):
            # Every node takes its first uncovered point as the middle of a new child.
            first = np.flatnonzero(np.diff(owner[left], prepend=-1))
            middle = np.repeat(order[places[left[first]]], np.diff(np.append(first, len(left))))
            distance = ((flat[order[places[left]]] - flat[middle]) ** 2).sum(axis=1)
            near = distance <= limit[left]
            child[left[near]], away[left[near]] = turn, distance[near]
            middles.append((owner[left[first]], np.full(len(first), turn), order[places[left[first]]]))
            left, turn = left[~near], turn + 1
        sorting = np.argsort(owner * turn + child, kind="stable")
        order[places] = order[places[sorting]]
        parents, turns, middle = (np.concatenate(x) for x in zip(*middles))
        by_place = np.lexsort((turns, parents))
        edges = np.flatnonzero(np.diff((owner * turn + child)[sorting], prepend=-1))
        below = np.zeros(len(edges), NODE)
        below["part"], below["middle"] = level["part"][parents[by_place]], middle[by_place]
        below["start"], below["end"] = places[edges], places[edges] + np.diff(np.append(edges, len(places)))
        below["radius"] = np.sqrt(np.maximum.reduceat(away[sorting], edges))
        begin = sum(map(len, levels))
        own, first, count = np.unique(parents[by_place], return_index=True, return_counts=True)
        level["child"][own], level["children"][own] = begin + first, count
        levels.append(below)


def squares(points: np.ndarray, parts: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each point to all centres of its part; exact for whole numbers below 2^24."""
    found = np.empty((len(points), centres.shape[1]))
    for part in np.unique(parts):
        own, others = np.flatnonzero(parts == part), centres[part]
        found[own] = ((points[own] ** 2).sum(axis=1)[:, None] - 2 * points[own] @ others.T) + (others**2).sum(axis=1)
    return found


def assign(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, centres: np.ndarray) -> tuple:
    """Which ranges of ``order`` and which single places go to which centre.

    ``centres`` is (sets, centres, components). Returns (starts, ends, nearest) of the ranges
    that were assigned as a whole and (places, nearest) of the points that were compared; ties go to
    the first centre.
    """
    flat, centres = points.reshape(-1, points.shape[2]), centres.astype(np.float64)
    active, whole, open_leaves = np.flatnonzero(nodes["start"] == nodes["part"] * points.shape[1])[:points.shape[0]], [], []
    while len(active):
        own = nodes[active]
        distance = np.sqrt(squares(flat[own["middle"]].astype(np.float64), own["part"], centres))
        nearest = distance.argmin(axis=1)
        if distance.shape[1] > 1:
            two = np.partition(distance, 1, axis=1)[:, :2]
            # The margin covers the rounding of square roots.
            sure = two[:, 1] - two[:, 0] > 2 * own["radius"] + 1e-9 * (1 + two[:, 1])
        else:
            sure = np.ones(len(own), bool)
        whole.append((own["start"][sure], own["end"][sure], nearest[sure]))
        open_leaves.append(active[~sure & (own["children"] == 0)])
        parents = own[~sure & (own["children"] > 0)]
        active = ranges(parents["child"], parents["child"] + parents["children"])
    leaves = nodes[np.concatenate(open_leaves)]
    places = ranges(leaves["start"], leaves["end"])
    parts = np.repeat(leaves["part"], leaves["end"] - leaves["start"])
    nearest = np.empty(len(places), np.int64)
    for begin in range(0, len(places), 1 << 16):
        part = slice(begin, begin + (1 << 16))
        nearest[part] = squares(flat[order[places[part]]].astype(np.float64), parts[part], centres).argmin(axis=1)
    return *(np.concatenate(x) for x in zip(*whole)), places, nearest
