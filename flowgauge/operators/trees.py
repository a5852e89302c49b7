"""Growing decision trees on the points of one task, and fitting support vector machines on summarised rows.

Points are distinct training rows with their class and a weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Several trees in one list of nodes, of which the first `count` are the roots.

    `feature` is the one that a node compares with its `cut` (-1: a leaf), `child` the place of the node for values up to the cut,
    followed by the one for greater values.  `share` is the attack share in a node and `gain` what its cut takes off the impurity."""

    count: int
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray
    gain: np.ndarray


# Of the two bits for the classes that a value occurs with: 0 benign, 1 attack, 2 both
MIXED = 2


def _best_cuts(place: np.ndarray, span: int, start: np.ndarray, weight: np.ndarray, ones: np.ndarray, held: np.ndarray, held_ones: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best cut of each node that has one: the node, the impurity left, the last item before the cut and the sums up to it.

    Items are sorted by `place`: the node, then in `span` bits the value's rank and its two bits for the classes it occurs with.
    `start` is the first item of each node."""
    sums, sums_ones = np.cumsum(weight), np.cumsum(ones)
    change = place[1:] ^ place[:-1]
    # A cut between values that occur with the same single class is never the best.
    cuts = ((change | place[:-1] & MIXED) & 3) > 0
    cuts &= change > 0
    cuts[start[1:] - 1] = False
    ends = np.flatnonzero(cuts)
    # The cuts of a node lie between its first item and the next node's.
    first = np.searchsorted(ends, start)
    count = np.diff(first, append=len(ends))
    cut = np.flatnonzero(count)
    if not len(cut):
        return cut, np.zeros(0), ends, np.zeros(0), np.zeros(0)
    first, count, begun = first[cut], count[cut], start[cut]
    left = sums.take(ends) - np.repeat(sums[begun] - weight[begun], count)
    left_ones = sums_ones.take(ends) - np.repeat(sums_ones[begun] - ones[begun], count)
    right, right_ones = np.repeat(held[cut], count) - left, np.repeat(held_ones[cut], count) - left_ones
    mixed = left_ones * (left - left_ones) / left + right_ones * (right - right_ones) / right
    # The least of each node, the lowest cut among equals
    least = np.flatnonzero(mixed == np.repeat(np.minimum.reduceat(mixed, first), count))
    chosen = least[np.searchsorted(least, first)]
    return cut, mixed[chosen], ends[chosen], left[chosen], left_ones[chosen]


def grow_trees(points: np.ndarray, attack: np.ndarray, weights: np.ndarray, tried: int, rng: np.random.Generator,
               sizes: np.ndarray | None = None, enough: int = 0) -> Trees:
    """One tree for each row of `weights` (trees x points, whole numbers), grown until its leaves hold one class or one point.

    Each node takes the cut with the least Gini impurity among `tried` random features that differ within it.  All nodes of a
    level are cut together.  With `sizes`, one for each point, nodes whose sizes add up to `enough` at most stay whole."""
    node, point = np.nonzero(weights)
    # Points with equal weights are one item in all trees.
    wide = int(weights.max(initial=0)) + 1
    items, item = np.unique(point * wide + weights[node, point], return_inverse=True)
    point, weight = items // wide, (items % wide).astype(float)
    ones, count = weight * attack[point], len(items)
    known = [np.unique(column, return_inverse=True) for column in points.T]
    ranks = []
    for value, rank in known:
        share = np.bincount(rank, attack, len(value)) / np.bincount(rank, minlength=len(value))
        ranks.append((rank << 2 | np.where(share == 0, 0, np.where(share == 1, 1, MIXED))[rank])[point])
    ranks, span, bits = np.concatenate(ranks), 2 + max(len(value) for value, _ in known).bit_length(), count.bit_length()
    values, starts = np.concatenate([value for value, _ in known]), np.cumsum([0, *(len(value) for value, _ in known)])
    nodes, placed, levels = len(weights), 0, []
    held, held_ones = np.bincount(node, weight[item], nodes), np.bincount(node, ones[item], nodes)
    # The items of a node stand together, in the order of the nodes.
    size = np.bincount(node, minlength=nodes)
    while nodes:
        open_node = (held_ones > 0) & (held_ones < held)
        if sizes is not None:
            open_node &= np.bincount(np.repeat(np.arange(nodes), size), sizes[point[item]], nodes) > enough
        # From here on only open nodes count, under numbers of their own.
        opened = np.flatnonzero(open_node)
        if len(opened) < nodes:
            item, size = item[np.repeat(open_node, size)], size[opened]
        all_held, all_ones = held.take(opened), held_ones.take(opened)
        choice = np.argsort(rng.random((len(known), len(opened))), axis=0) if len(opened) else []
        least, best, wanted = np.full(len(opened), np.inf), np.full(len(opened), -1), np.full(len(opened), tried)
        low, high, below, left, left_ones = (np.zeros(len(opened), kind) for kind in (int, int, int, float, float))
        for one, feature in enumerate(choice):
            # Features that don't differ within a node are passed over.
            among = np.flatnonzero(wanted > 0)
            if not len(among):
                break
            own_size = size[among]
            own_item = item if len(among) == len(opened) else item[np.repeat(wanted > 0, size)]
            # One number for place and item sorts faster than items by their place.
            place = ranks.take(np.repeat(feature[among] * count, own_size) + own_item)
            place += np.repeat(np.arange(len(among)) << span, own_size)
            place <<= bits
            place += own_item
            place.sort()
            own_item = place & (1 << bits) - 1
            place >>= bits
            start = np.cumsum(own_size) - own_size
            cut, impurity, end, *sums = _best_cuts(place, span, start, weight.take(own_item), ones.take(own_item), all_held[among], all_ones[among])
            better = np.flatnonzero(impurity < least.take(among[cut]))
            wanted[among[cut]] -= 1
            own, end = cut[better], end[better]
            cut = among[own]
            least[cut], best[cut], left[cut], left_ones[cut] = impurity[better], feature[cut], sums[0][better], sums[1][better]
            low[cut], high[cut], below[cut] = place[end] & (1 << span) - 1, place[end + 1] & (1 << span) - 1, end + 1 - start[own]
            # Items stay in the order of the best feature, so a cut parts them in two runs.
            if len(cut) == len(opened):
                item = own_item
            else:
                ordered, own_ordered = np.zeros(len(opened), bool), np.zeros(len(among), bool)
                ordered[cut] = own_ordered[own] = True
                item[np.repeat(ordered, size)] = own_item[np.repeat(own_ordered, own_size)]
        split = np.flatnonzero(best >= 0)
        feature, cut, child, gain = np.full(nodes, -1), np.zeros(nodes), np.full(nodes, -1), np.zeros(nodes)
        at, start = opened[split], starts.take(best[split])
        lower, upper = values.take(start + (low[split] >> 2)), values.take(start + (high[split] >> 2))
        with np.errstate(invalid="ignore", over="ignore"):
            middle = lower / 2 + upper / 2
        feature[at], cut[at] = best[split], np.where((lower <= middle) & (middle < upper), middle, lower)
        child[at] = placed + nodes + 2 * np.arange(len(split))
        gain[at] = all_ones[split] * (all_held[split] - all_ones[split]) / all_held[split] - least[split]
        levels.append((feature, cut, child, held_ones / held, gain))
        if len(split) < len(opened):
            item = item[np.repeat(best >= 0, size)]
        placed, nodes = placed + nodes, 2 * len(split)
        size, held, held_ones = (np.stack([part[split], every[split] - part[split]], axis=1).ravel()
                                 for part, every in ((below, size), (left, all_held), (left_ones, all_ones)))
    return Trees(len(weights), *(np.concatenate(part) for part in zip(*levels)))


def leaves(trees: Trees, root: int, points: np.ndarray) -> np.ndarray:
    """The leaf of one tree that each point falls into."""
    node, rows = np.full(len(points), root), np.arange(len(points))
    while len(rows):
        rows = rows[trees.feature[node[rows]] >= 0]
        at = node[rows]
        node[rows] = trees.child[at] + (points[rows, trees.feature[at]] > trees.cut[at])
    return node


def votes(trees: Trees, points: np.ndarray) -> np.ndarray:
    """The sum over the trees of the attack share in the leaf that each point falls into."""
    return sum((trees.share[leaves(trees, root, points)] for root in range(trees.count)), np.zeros(len(points)))


def fit_margin(x: np.ndarray, attack: np.ndarray, rows: np.ndarray, cost: float, smooth: float = 0.25) -> np.ndarray:
    """Weights of a linear support vector machine, the last one being the offset.

    Minimises half the squared weights plus `cost` times the hinge loss, whose corner is rounded over
    a width of `smooth` on either side, by Newton steps that are halved until they improve."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(attack > 0, 1.0, -1.0)
    keep = np.r_[np.ones(x.shape[1] - 1), 1e-6]

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        short = 1 - sign * (x @ w)
        bent = np.where(short > smooth, short, np.where(short < -smooth, 0, (short + smooth) ** 2 / (4 * smooth)))
        return (keep * w * w).sum() / 2 + cost * (rows * bent).sum(), short

    w = np.zeros(x.shape[1])
    value, short = loss(w)
    for _ in range(100):
        slope = np.clip((short + smooth) / (2 * smooth), 0, 1)
        gradient = keep * w - cost * x.T @ (rows * slope * sign)
        curve = rows * (np.abs(short) <= smooth) / (2 * smooth)
        step = np.linalg.solve(np.diag(keep) + cost * (x * curve[:, None]).T @ x, gradient)
        size = 1.0
        while (new := loss(w - size * step))[0] > value - 1e-4 * size * (gradient @ step) and size > 1e-8:
            size /= 2
        if value - new[0] <= 1e-7 * value:
            break
        w, (value, short) = w - size * step, new
    return w
