"""A flat proximity graph over unit vectors: robust pruning, greedy search and search within a range.

All functions work on whole batches of queries at once.  A graph is an array of
neighbours per vector, padded with -1.
"""

from __future__ import annotations

import numpy as np

DEGREE, SLACK = 24, 1.2
QUERIES_AT_ONCE, PAIRS_AT_ONCE = 1024, 1 << 18


def medoid(points: np.ndarray) -> int:
    """The vector nearest to the mean of all."""
    return int(np.argmax(points @ points.mean(axis=0)))


def _fresh(seen: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs (row, id) not seen before, which are marked as seen; ids under 0 are none."""
    new = (ids >= 0) & ~seen[rows, ids]
    keys = np.unique(rows[new] * seen.shape[1] + ids[new])
    rows, ids = keys // seen.shape[1], keys % seen.shape[1]
    seen[rows, ids] = True
    return rows, ids


def greedy_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int,
                  seen: np.ndarray, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Ids and similarities of about the ``beam`` nearest vectors of each query, nearest first; -1 where there are fewer.

    The search goes from ``start`` to the neighbours of the ``width`` nearest
    vectors whose neighbours aren't known yet, until the ``beam`` nearest are all
    known.  ``seen`` (queries by vectors) is filled with what was compared.
    """
    count = len(queries)
    ids = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf)
    known = np.zeros((count, beam), bool)
    ids[:, 0], near[:, 0], seen[:, start] = start, queries @ points[start], True
    rows = np.arange(count)
    while len(rows):
        open_ = np.where(known[rows] | (ids[rows] < 0), -np.inf, near[rows])
        pick = np.argsort(-open_, axis=1, kind="stable")[:, :width]
        chosen = np.take_along_axis(open_, pick, 1) > -np.inf
        active = chosen.any(axis=1)
        rows, pick, chosen = rows[active], pick[active], chosen[active]
        if not len(rows):
            break
        known[rows[:, None], pick] |= chosen
        further = np.where(chosen[:, :, None], graph[np.take_along_axis(ids[rows], pick, 1)], -1).reshape(len(rows), -1)
        who, found = _fresh(seen, np.repeat(rows, further.shape[1]), further.ravel())
        if not len(who):
            continue
        similar = np.einsum("ij,ij->i", queries[who], points[found])
        place = np.searchsorted(rows, who)
        column = np.arange(len(who)) - np.searchsorted(who, who)
        more = np.full((len(rows), int(column.max()) + 1), -np.inf)
        names = np.full(more.shape, -1)
        more[place, column], names[place, column] = similar, found
        near_, ids_ = np.hstack([near[rows], more]), np.hstack([ids[rows], names])
        known_ = np.hstack([known[rows], np.zeros(more.shape, bool)])
        best = np.argsort(-near_, axis=1, kind="stable")[:, :beam]
        near[rows], ids[rows], known[rows] = (np.take_along_axis(x, best, 1) for x in (near_, ids_, known_))
    return ids, near


def robust_prune(points: np.ndarray, whose: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours for each vector of ``whose``: the nearest candidates, without those that another neighbour is much nearer to."""
    out = np.full((len(whose), DEGREE), -1)
    for first in range(0, len(whose), 256):
        own, ids = whose[first:first + 256], np.sort(candidates[first:first + 256], axis=1)
        alive = (ids >= 0) & (ids != own[:, None])
        alive[:, 1:] &= ids[:, 1:] != ids[:, :-1]
        vectors = points[ids]
        far = 1 - np.einsum("ikj,ij->ik", vectors, points[own])
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        each = np.arange(len(own))
        for k in range(DEGREE):
            nearest = np.where(alive, far, np.inf).argmin(axis=1)
            some = alive[each, nearest]
            if not some.any():
                break
            out[first + each[some], k] = ids[each, nearest][some]
            # 1 - cosine is half the squared distance, so the slack counts twice.
            alive &= ~(some[:, None] & (SLACK ** 2 * between[each, nearest] <= far))
            alive[each, nearest] = False
    return out


def _with_reverse(points: np.ndarray, graph: np.ndarray, changed: np.ndarray, most: int = 4 * DEGREE) -> None:
    """Let the neighbours of the ``changed`` vectors know them too, pruning lists that grow too long."""
    source, target = np.repeat(changed, DEGREE), graph[changed].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    nodes, row = np.unique(target[place < most], return_inverse=True)
    lists = np.full((len(nodes), most), -1)
    lists[row, place[place < most]] = source[place < most]
    graph[nodes] = robust_prune(points, nodes, np.hstack([graph[nodes], lists[:, :max(1, int(place.max(initial=0)) + 1)]]))


def build_graph(points: np.ndarray, beam: int) -> np.ndarray:
    """The graph over ``points`` (in random order): each batch doubles it, and a last round revises every vector."""
    count = len(points)
    graph = np.full((count, DEGREE), -1)
    first = min(count, DEGREE + 1)
    graph[:first, :first - 1] = [[b for b in range(first) if b != a] for a in range(first)]
    rounds = []
    while first < count:
        rounds.append((first, min(count, 2 * first)))
        first = rounds[-1][1]
    for start, end in [*rounds, (0, count)]:
        top = medoid(points[:start or count])
        for low in range(start, end, QUERIES_AT_ONCE):
            batch = np.arange(low, min(end, low + QUERIES_AT_ONCE))
            ids, _ = greedy_search(points, graph, points[batch], top, beam, np.zeros((len(batch), count), bool))
            graph[batch] = robust_prune(points, batch, np.hstack([ids, graph[batch]]))
            _with_reverse(points, graph, batch)
    return graph


def range_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int,
                 own: np.ndarray | None = None) -> np.ndarray:
    """Which of ``points`` each query is as similar to as ``least`` or more, as a table of truth values.

    What greedy search from the medoid finds in range is expanded to its
    neighbours in range, and so on.  ``own`` tells where the queries themselves
    are among the points, if they are; their neighbours are looked at too.
    """
    found = np.zeros((len(queries), len(points)), bool)
    top = medoid(points)
    for low in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[low:low + QUERIES_AT_ONCE]
        ids, near = greedy_search(points, graph, part, top, beam, np.zeros((len(part), len(points)), bool))
        rows, column = np.nonzero(near >= least)
        seen = found[low:low + len(part)].copy()
        seen[rows, ids[rows, column]] = True
        todo = [(rows, ids[rows, column])]
        found[low + rows, ids[rows, column]] = True
        if own is not None:
            todo.append((np.arange(len(part)), own[low:low + QUERIES_AT_ONCE]))
        while todo:
            rows, ids = todo.pop()
            if len(rows) > PAIRS_AT_ONCE:
                todo.append((rows[PAIRS_AT_ONCE:], ids[PAIRS_AT_ONCE:]))
                rows, ids = rows[:PAIRS_AT_ONCE], ids[:PAIRS_AT_ONCE]
            rows, ids = _fresh(seen, np.repeat(rows, graph.shape[1]), graph[ids].ravel())
            close = np.einsum("ij,ij->i", part[rows], points[ids]) >= least
            if close.any():
                found[low + rows[close], ids[close]] = True
                todo.append((rows[close], ids[close]))
    return found


def linked_groups(found: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The queries and the points of each connected part of a table of links."""
    groups, left = [], found.any(axis=1)
    for first in np.flatnonzero(left):
        if not left[first]:
            continue
        rows, columns, fresh = np.zeros(0, np.int64), np.zeros(found.shape[1], bool), np.array([first])
        while len(fresh):
            rows, left[fresh] = np.append(rows, fresh), False
            more = found[fresh].any(axis=0) & ~columns
            columns |= more
            fresh = np.flatnonzero(left)
            fresh = fresh[found[np.ix_(fresh, np.flatnonzero(more))].any(axis=1)]
        groups.append((rows, np.flatnonzero(columns)))
    return groups


def links_in_range(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int,
                   own: np.ndarray | None = None) -> np.ndarray:
    """Like :func:`range_search`, then every connected part of what it found is compared in full, which adds links that the search missed."""
    found = range_search(points, graph, queries, least, beam, own)
    if own is not None:
        found[:, own] |= found.T[own]
    for rows, columns in linked_groups(found):
        if len(rows) > 1 or len(columns) > 1:
            found[np.ix_(rows, columns)] = queries[rows] @ points[columns].T >= least
    return found
