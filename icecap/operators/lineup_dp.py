"""Exact lineup selection for one group of candidates (runs inside a Spark task).

Choose skaters maximising the total objective such that exactly ``skaters``
of them have the UTIL flag, at least ``min_centres`` have C, ``min_wings`` W
and ``min_defence`` D (a two-flag player counts for both), and salaries sum to
at most the cap. Players without UTIL may be added on top when they help.

A 0/1 knapsack dynamic program over states (UTIL count, C, W and D counts
capped at their minimums, salary in units of the salaries' greatest common
divisor) answers every cap - every goalie facing the same opponent - from one
table. Ties: highest objective, then lowest salary, then the smallest
ascending list of ids - the walk back visits players by ascending id, keeps
each one when an equally good lineup with it exists under the choices made so
far, and carries every table state that such lineups may pass through.
Objectives are summed as integers (in 1/400 when that is exact, else in
millionths), so equal totals compare equal.

Most groups never need all their candidates. With a price put on salary, the best lineup
holding a given player is bounded from above by sorting alone (``lineup_bounds``). A few players
with high bounds give good lineups, and whoever's bound stays below these can be left out.

Most groups never need that whole table either. Candidates are first taken position by
position (``walk_positions``), where a table only counts the positions met so far and
not yet complete, a tenth of the states. That settles every cap with one best lineup;
for the others it names the players of all best lineups, and only these go
through the table by id.

Memory: the table itself is two layers; the walk back needs one byte per state
and candidate (whether taking, and whether skipping, the candidate attains the
state's best, and which predecessors of a capped C/W/D count attain it). When
those bytes exceed
``max_decision_bytes`` the candidates are cut into chunks: the forward pass
keeps the table at each chunk start and the last chunk's bytes, and the walk
back recomputes those of the chunks before, one at a time, for all caps
together. Any candidate count and any whole salaries are solved exactly: a
layer has at most one state per count combination and unit of the cap.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement, product
from math import gcd, prod

import numpy as np

# Decision bits of one state and candidate: taking it attains the state's
# best; skipping it does; and per capped count (C, W, D), the predecessor one
# below the cap attains it, or the predecessor at the cap does.
TAKEN = 1
SKIPPED = 2
LOWER_BITS = (4, 8, 16)
UPPER_BITS = (32, 64, 128)

#: Players that the first good lineups are sought among.
FIRST_LOOK = 28


def prune_dominated(salary, value, flags, util, ids, keep: int, block: int = 2048):
    """Indices of the players that some optimal lineup may need.

    A UTIL player is dominated by another UTIL player whose flags include its
    flags, who costs no more and scores no less (equal salary and score: the
    smaller id dominates). With ``keep`` or more dominators, some dominator is
    always free to replace it without loss - and, on a tie, the swap makes the
    id list smaller - so it is never needed. Players without UTIL are kept.
    Dominators are counted ``block`` players at a time, so memory stays
    bounded by ``block`` x candidates.
    """
    n = len(salary)
    if n <= keep:
        return np.arange(n)
    order = np.lexsort((ids, -value, salary))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.arange(n)
    counts = np.zeros(n, dtype=np.int64)
    for lo in range(0, n, block):
        sl = slice(lo, min(lo + block, n))
        superset = (flags[sl, None, :] >= flags[None, :, :]).all(axis=2)
        dominates = (superset & (salary[sl, None] <= salary[None, :])
                     & (value[sl, None] >= value[None, :]) & (rank[sl, None] < rank[None, :])
                     & util[sl, None] & util[None, :])
        counts += dominates.sum(axis=0)
    return np.nonzero(counts < keep)[0]


#: Results of ``_position_counts``, a few for all groups of a task.
_COUNTS: dict[tuple, np.ndarray] = {}


def _position_counts(kinds: tuple, skaters: int, mins: tuple) -> np.ndarray:
    """Every way to take ``skaters`` players of the flag sets ``kinds`` that meets the minimums."""
    asked = (kinds, skaters, mins)
    if asked in _COUNTS:
        return _COUNTS[asked]
    picks = np.array(list(combinations_with_replacement(range(len(kinds)), skaters)))
    counts = (picks[:, :, None] == np.arange(len(kinds))).sum(axis=1)
    _COUNTS[asked] = counts[(counts @ np.array(kinds) >= np.array(mins)).all(axis=1)]
    return _COUNTS[asked]


def lineup_bounds(units, values, flags, tops, skaters: int, mins, prices: int = 12):
    """For each cap and player, a value that no lineup with the player exceeds; None without lineups.

    All players have UTIL. Salary may be overspent or saved at a price, so the best lineup takes the best
    players of each flag set; any price gives a bound, and the lowest of several counts.
    """
    kinds, kind = np.unique(flags.astype(np.int64) @ np.array([4, 2, 1]), return_inverse=True)
    counts = _position_counts(tuple((k >> 2 & 1, k >> 1 & 1, k & 1) for k in kinds.tolist()), skaters, tuple(mins))
    if not len(counts):
        return None
    tops = np.array(tops, dtype=np.float64)
    missing = -1e15

    def at(price):
        gain = values - price[:, None] * units
        ranked, total = [], 0
        for k in range(len(kinds)):
            own = -np.sort(-gain[:, kind == k], axis=1)[:, :skaters]
            best = np.full((len(price), skaters + 1), missing)
            best[:, 0] = 0
            best[:, 1:own.shape[1] + 1] = own
            total = total + np.cumsum(best, axis=1)[:, counts[:, k]]
            ranked.append(best)
        # One player of the flag set makes room for the given one.
        room = np.stack([np.where(counts[:, k] > 0, total - best[:, counts[:, k]], missing).max(axis=1)
                         for k, best in enumerate(ranked)], axis=1)
        paid = price * tops[:, None]
        return paid + total.max(axis=1), (paid[:, :, None] + room[:, kind] + gain).min(axis=1)

    price = np.linspace(0, 4 * max(values.max(), 1) / max(units.mean(), 1), prices)
    whole, bounds = at(price)
    for _ in range(2):
        near = whole.argmin(axis=1)
        price = np.linspace(price[max(near.min() - 1, 0)], price[min(near.max() + 1, prices - 1)], prices)
        whole, closer = at(price)
        bounds = np.minimum(bounds, closer)
    return bounds


def integer_values(objective: np.ndarray):
    """Objectives as exact integers and their scale."""
    scaled = objective * 400
    rounded = np.round(scaled)
    if np.all(np.abs(scaled - rounded) < 1e-6):
        return rounded.astype(np.int64), 400
    return np.round(objective * 1_000_000).astype(np.int64), 1_000_000


def _at(ndim: int, axis: int, index):
    idx = [slice(None)] * ndim
    idx[axis] = index
    return tuple(idx)


#: (C, W, D) flags in the order that keeps few position counts open at a time.
POSITION_ORDER = [(0, 0, 0), (0, 0, 1), (1, 0, 1), (1, 0, 0), (1, 1, 0), (0, 1, 0), (0, 1, 1), (1, 1, 1)]


def _moves(flag: bool, least: int, old: tuple[int, int], new: tuple[int, int]):
    """How taking a player moves one capped count: (first old count, last, step) within both ranges."""
    steps = [(old[0], min(old[1], least - 1), 1), (max(old[0], least), old[1], 0)] if flag else [(*old, 0)]
    cut = [(max(a, new[0] - step), min(b, new[1] - step), step) for a, b, step in steps]
    return [m for m in cut if m[0] <= m[1]]


class _Step:
    """How one kind of player leads from the counts open before it to those open after it."""

    def __init__(self, flags, util, mins, before, after):
        self.util, self.before, self.after = util, before, after
        self.moves = list(product(*(_moves(flags[a], mins[a], before[a], after[a]) for a in range(3))))
        self.blocks = [self._block(move, util) for move in self.moves]
        kept = list(product(*(_moves(False, mins[a], before[a], after[a]) for a in range(3))))
        self.kept = [self._block(move, 0) for move in kept]

    def _block(self, move, util):
        source = [slice(lo - a[0], hi - a[0] + 1) for (lo, hi, _), a in zip(move, self.before)]
        target = [slice(lo + by - b[0], hi + by - b[0] + 1) for (lo, hi, by), b in zip(move, self.after)]
        return (slice(0, -util or None), *source), (slice(util, None), *target)

    def forward(self, old, shape, neg, units, value):
        """The table after a player who may be skipped or taken."""
        if self.before == self.after:
            new = old.copy()
        else:
            new = np.full(shape, neg, dtype=old.dtype)
            for source, target in self.kept:
                new[target] = old[source]
        width = shape[-1] - units
        if width > 0:
            for source, target in self.blocks:
                better = new[target][..., units:]
                np.maximum(better, old[source][..., :width] + value, out=better)
        return new

    def back(self, states, old, new, units, value):
        """States before the player on the way to ``states``: those without and those with the player."""
        (c0, c1), (w0, w1), (d0, d1) = self.before
        (c2, _), (w2, _), (d2, _) = self.after
        skipped, taken = [], []
        for state in states:
            n, c, w, d, paid = state
            total = new[n, c - c2, w - w2, d - d2, paid]
            if (c0 <= c <= c1 and w0 <= w <= w1 and d0 <= d <= d1
                    and old[n, c - c0, w - w0, d - d0, paid] == total):
                skipped.append(state)
            if n < self.util or paid < units:
                continue
            for (cl, ch, cs), (wl, wh, ws), (dl, dh, ds) in self.moves:
                x, y, z = c - cs, w - ws, d - ds
                if (cl <= x <= ch and wl <= y <= wh and dl <= z <= dh
                        and old[n - self.util, x - c0, y - w0, z - d0, paid - units] + value == total):
                    taken.append((n - self.util, x, y, z, paid - units))
        return skipped, taken


def walk_positions(units, values, flags, util, tops, skaters, mins, max_bytes):
    """Members of the best lineups for each cap (``tops``, in salary units).

    Returns per cap None when there is no lineup, else (candidates in some best lineup,
    whether there is only one, total value, salary units); None for all when the tables
    would exceed ``max_bytes``.
    """
    # A lineup has exactly ``skaters`` UTIL players, so the cheapest one's salary is paid that often anyway.
    base = int(units[util].min()) if util.any() else 0
    units, tops = units - base * util, [cap - skaters * base for cap in tops]
    n, top = len(units), max(*tops, 0)
    place = {f: i for i, f in enumerate(POSITION_ORDER)}
    kinds = [tuple(f) for f in flags.astype(int).tolist()]
    order = sorted(range(n), key=lambda i: place[kinds[i]])
    # The range of each count before candidate k: 0 until a player has the position,
    # and only the complete count once no later player has it.
    ranges = []
    for axis, least in enumerate(mins):
        having = np.nonzero(flags[order, axis])[0]
        first, last = (having[0], having[-1]) if len(having) else (n, -1)
        ranges.append([(0 if k <= last else least, least if k > first else 0) for k in range(n + 1)])
    if any(lo > hi for r in ranges for lo, hi in r):
        return [None] * len(tops)
    ranges = list(zip(*ranges))
    shapes = [(skaters + 1, *(hi - lo + 1 for lo, hi in r), top + 1) for r in ranges]
    dtype = np.int32 if int(np.abs(values).sum()) < 2 ** 28 else np.int64
    if sum(prod(shape) for shape in shapes) * np.dtype(dtype).itemsize > max_bytes:
        return None
    neg = -(2 ** 30) if dtype is np.int32 else -(2 ** 62)
    layers = [np.full(shapes[0], neg, dtype=dtype)]
    layers[0][0, 0, 0, 0, 0] = 0
    known, steps = {}, []
    for k, item in enumerate(order):
        kind = (kinds[item], int(util[item]), mins, ranges[k], ranges[k + 1])
        if kind not in known:
            known[kind] = _Step(*kind)
        steps.append((known[kind], int(units[item]), dtype(values[item])))
        layers.append(steps[k][0].forward(layers[k], shapes[k + 1], neg, *steps[k][1:]))

    final = layers[n][skaters, 0, 0, 0]
    found = []
    for cap in tops:
        reach = final[:max(cap + 1, 0)]
        best = reach.max(initial=neg)
        if best <= neg // 2:
            found.append(None)
            continue
        spent = int(np.argmax(reach == best))
        states, members, single = [(skaters, *mins, spent)], [], True
        for k in range(n - 1, -1, -1):
            step, cost, value = steps[k]
            skipped, taken = step.back(states, layers[k], layers[k + 1], cost, value)
            if taken:
                members.append(order[k])
            states = skipped + taken
            if len(states) > 1:
                states, single = list(set(states)), False
        found.append((members, single, int(best), spent + skaters * base))
    return found


class _Table:
    """Forward pass of the dynamic program over a fixed candidate order."""

    def __init__(self, units, values, flags, util, shape, dtype, neg):
        self.units, self.values, self.flags, self.util = units, values, flags, util
        self.shape, self.dtype, self.neg = shape, dtype, neg
        self.taken = np.empty(shape, dtype=dtype)

    def start(self):
        dp = np.full(self.shape, self.neg, dtype=self.dtype)
        dp[0, 0, 0, 0, 0] = 0
        return dp

    def run(self, dp, lo: int, hi: int, codes=None):
        """Advance ``dp`` over candidates lo..hi-1; fill ``codes[k - lo]`` when given."""
        nxt = np.empty_like(dp)
        for k in range(lo, hi):
            self._step(dp, k, nxt, None if codes is None else codes[k - lo])
            dp, nxt = nxt, dp
        return dp

    def _step(self, dp, k, out, code):
        taken, neg = self.taken, self.neg
        skaters, top = self.shape[0] - 1, self.shape[-1] - 1
        u, s = int(self.util[k]), int(self.units[k])
        if s <= top:
            taken[:u] = neg
            taken[u:, :, :, :, :s] = neg
            taken[u:, :, :, :, s:] = dp[:skaters + 1 - u, :, :, :, :top + 1 - s]
        else:
            taken.fill(neg)
        if code is not None:
            code.fill(0)
        # D, then W, then C: on the way back C's predecessor is settled first,
        # then W's, then D's - the lexicographic order of predecessor states.
        for axis in (3, 2, 1):
            cap_at = self.shape[axis] - 1
            if not self.flags[k, axis - 1] or cap_at == 0:
                continue
            below, at_cap = taken[_at(5, axis, cap_at - 1)], taken[_at(5, axis, cap_at)]
            if code is not None:
                mark = code[_at(5, axis, cap_at)]
                mark |= (below >= at_cap).astype(np.uint8) * np.uint8(LOWER_BITS[axis - 1])
                mark |= (at_cap >= below).astype(np.uint8) * np.uint8(UPPER_BITS[axis - 1])
            np.maximum(below, at_cap, out=at_cap)
            if cap_at > 1:
                taken[_at(5, axis, slice(1, cap_at))] = taken[_at(5, axis, slice(0, cap_at - 1))]
            taken[_at(5, axis, 0)] = neg
        taken += self.dtype(self.values[k])
        np.maximum(dp, taken, out=out)
        if code is not None:
            code |= (taken >= dp).view(np.uint8)
            code |= (dp >= taken).view(np.uint8) * np.uint8(SKIPPED)


def solve(ids, objective, salary, c, w, d, util, caps, skaters=8, min_c=2, min_w=3,
          min_d=2, max_decision_bytes=1 << 28):
    """Best lineup for each cap.

    Returns a list aligned with ``caps``: None when infeasible, else
    (chosen ids sorted, objective total, salary total). ``max_decision_bytes``
    only bounds the memory.
    """
    ids = np.asarray(ids, dtype=np.int64)
    caps = [int(x) for x in caps]
    result = [None] * len(caps)
    if len(ids) == 0 or max(caps) < 0:
        return result
    salary = np.asarray(salary, dtype=np.int64)
    objective = np.asarray(objective, dtype=np.float64)
    flags = np.stack([np.asarray(c, bool), np.asarray(w, bool), np.asarray(d, bool)], axis=1)
    util = np.asarray(util, dtype=bool)
    max_cap = max(caps)
    fits = np.nonzero(salary <= max_cap)[0]
    ids, salary, objective, flags, util = (ids[fits], salary[fits], objective[fits],
                                           flags[fits], util[fits])
    values, scale = integer_values(objective)
    unit = int(np.gcd.reduce(salary)) or 1
    mins = (min_c, min_w, min_d)
    asked = [gi for gi, cap in enumerate(caps) if cap >= 0]
    tops = [caps[gi] // unit for gi in asked]

    def walk(part):
        return walk_positions(salary[part] // unit, values[part], flags[part], util[part], tops, skaters, mins,
                              max_decision_bytes)

    kept, walked = np.arange(len(ids)), None
    bounds = None
    if util.all() and len(ids) > FIRST_LOOK:
        bounds = lineup_bounds(salary // unit, values, flags, tops, skaters, mins)
    if bounds is not None:
        likely = (bounds.max(axis=1, keepdims=True) - bounds).min(axis=0)
        first = np.sort(np.argsort(likely, kind="stable")[:FIRST_LOOK])
        found = walk(first)
        if found is not None and None not in found:
            # Values are whole numbers, so half a one covers rounding in the bounds.
            reached = np.array([best[2] for best in found])[:, None] - 0.5
            kept = np.nonzero((bounds >= reached).any(axis=0))[0]
            if np.isin(kept, first).all():
                kept, walked = first, found
    if walked is None:
        kept = kept[prune_dominated(salary[kept], values[kept], flags[kept], util[kept], ids[kept], skaters)]
        walked = walk(kept)
    if walked is not None:
        tied, needed = [], set()
        for gi, best in zip(asked, walked):
            if best is None:
                continue
            members, single, total, spent = best
            if single:
                result[gi] = (sorted(int(ids[kept[m]]) for m in members), total / scale, spent * unit)
            else:
                tied.append(gi)
                needed.update(members)
        if not tied:
            return result
        kept, asked = kept[sorted(needed)], tied
    for gi, lineup in zip(asked, _first_by_id(
            ids[kept], salary[kept], values[kept], flags[kept], util[kept], [caps[gi] for gi in asked],
            scale, skaters, mins, max_decision_bytes)):
        result[gi] = lineup
    return result


def _first_by_id(ids, salary, values, flags, util, caps, scale, skaters, mins, max_decision_bytes):
    """Best lineup for each cap, of equal ones that with the smallest ascending list of ids."""
    result = [None] * len(caps)
    max_cap = max(caps)
    # Larger ids first, so the backward walk meets smaller ids first and keeps them on ties.
    kept = np.argsort(-ids, kind="stable")
    ids, salary, values, flags, util = ids[kept], salary[kept], values[kept], flags[kept], util[kept]
    n = len(ids)
    if n == 0:
        return result
    unit = reduce(gcd, [int(s) for s in salary if s > 0], 0) or 1
    units = salary // unit
    top = max_cap // unit
    min_c, min_w, min_d = mins
    shape = (skaters + 1, min_c + 1, min_w + 1, min_d + 1, top + 1)
    size = int(np.prod(shape))
    bound = int(np.abs(values).sum()) + 1
    dtype = np.int32 if bound < 2 ** 28 else np.int64
    neg = dtype(-(2 ** 30)) if dtype is np.int32 else dtype(-(2 ** 62))
    valid = neg // 2
    table = _Table(units, values, flags, util, shape, dtype, neg)

    chunk = max(1, min(n, max_decision_bytes // size))
    starts = list(range(0, n, chunk))
    codes = np.empty((min(chunk, n), *shape), dtype=np.uint8)
    dp, snapshots = table.start(), []
    for lo in starts[:-1]:
        snapshots.append(dp.copy())
        dp = table.run(dp, lo, lo + chunk)
    dp = table.run(dp, starts[-1], n, codes)

    final = dp[skaters, min_c, min_w, min_d]
    walks = {}
    for gi, cap in enumerate(caps):
        if cap < 0:
            continue
        reach = final[:cap // unit + 1]
        best = reach.max()
        if best <= valid:
            continue
        s = int(np.nonzero(reach == best)[0][0])
        walks[gi] = [{(skaters, min_c, min_w, min_d, s)}, [], int(best), s]

    for j in range(len(starts) - 1, -1, -1):
        if not walks:
            break
        lo, hi = starts[j], min(starts[j] + chunk, n)
        if j < len(snapshots):
            table.run(snapshots.pop(), lo, hi, codes)
        for k in range(hi - 1, lo - 1, -1):
            code = codes[k - lo]
            for walk in walks.values():
                takers = [st for st in walk[0] if code[st] & TAKEN]
                if not takers:
                    continue
                walk[0] = {p for st in takers
                           for p in _predecessors(code, st, k, util, flags, units, mins)}
                walk[1].append(int(ids[k]))

    for gi, (_, chosen, best, s) in walks.items():
        result[gi] = (sorted(chosen), best / scale, s * unit)
    return result


def _predecessors(code, state, item, util, flags, units, mins):
    """Every state before ``item`` from which taking it attains ``state``'s best."""
    cnt, s = state[0], state[4]
    found = [list(state[1:4])]
    for axis in range(3):
        if not flags[item, axis] or mins[axis] == 0:
            continue
        nxt = []
        for counts in found:
            x = counts[axis]
            if x < mins[axis]:
                options = (x - 1,) if x > 0 else ()
            else:
                where = code[(cnt, *counts, s)]
                options = tuple(o for o, bit in ((x - 1, LOWER_BITS[axis]), (x, UPPER_BITS[axis]))
                                if where & bit)
            for o in options:
                nxt.append(counts[:axis] + [o] + counts[axis + 1:])
        found = nxt
    return [(cnt - int(util[item]), *counts, s - int(units[item])) for counts in found]
