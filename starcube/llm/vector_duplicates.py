"""Near-duplicate vectors, by search in a robust-pruned flat graph.

Vectors of one label are linked if their cosine is ``least`` or more.

1. Equal vectors of one label form a class, and only its first one goes on.
2. Each vector goes to the nearest OVERLAP of its label's clusters, so shards
   overlap and near vectors practically always share one.  Centroids are fitted
   on a bounded sample.  A shard that stays too large, because its vectors are
   all alike, is dealt into blocks, and every block is compared with every other.
3. Each block builds a graph, and a vector's neighbours in all of them are united.
4. Each block searches the graph for the links of its vectors: greedily from the
   medoid, then over everything in range.  Links are confirmed in double
   precision.  Two vectors that share several shards are linked in one of them.
5. A task returns how many links each vector has and one link per vector that
   keeps its part of the graph connected, not all pairs; union-find joins these.
6. An audit compares some vectors with all others.  If it finds that too many
   links were missed, the search is repeated with a wider beam and more overlap.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.proximity_graph import build_graph, linked_groups, links_in_range
from starcube.llm.texts import mix
from starcube.operators.graph import connected_components
from starcube.session import materialize

SHARD_ROWS, BLOCK_ROWS = 2_000, 6_000
FANS = (8, 16, 32, 64)  # numbers of clusters that a label can have on the first level
FIT_SAMPLE, AUDIT_SAMPLE = 8_192, 1_024
EFFORTS = ((16, 3), (64, 5))  # beam and overlap
LEAST_RECALL = 0.95


def usable(vector: str) -> Column:
    """Whether a cosine with ``vector`` is defined: no null, NaN or infinite part, and not all zero."""
    part = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))  # NaN is larger than infinity
    return F.coalesce(F.forall(vector, part) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of length 1; with ``width``, cut or filled up with zeros to that many columns."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.asarray(vectors.flatten(), np.float64)
    width = int(lengths.max(initial=0)) if width is None else width
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(vectors), width))
    keep = column < width
    rows[np.repeat(np.arange(len(vectors)), lengths)[keep], column[keep]] = values[keep]
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)  # else squares may overflow
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of ``count`` clusters of the sample, by k-means."""
    centroids = sample[np.random.default_rng(count).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids ** 2).sum(axis=1) - 2 * rows @ centroids.T


def shard_plan(rows: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """For labels of so many rows, the number of clusters on the first level and the number of levels."""
    wanted = np.asarray(rows) * overlap / SHARD_ROWS
    fans = np.array(FANS)[np.minimum(np.searchsorted(FANS, wanted), len(FANS) - 1)]
    further = np.log(np.maximum(wanted / FANS[-1], 1)) / np.log(FANS[-1] / overlap)
    return fans, 1 + np.ceil(further).astype(int)


def _shards(overlap: int, sample: np.ndarray, levels: int) -> Callable:
    """A function that gives each vector the keys of its shards; later levels split what is left after earlier ones."""
    first = {fan: fit_centroids(sample, fan) for fan in FANS}
    later, rest, centroids = [], sample, first[FANS[-1]]
    for _ in range(levels - 1):
        rest = rest - centroids[_distances(rest, centroids).argmin(axis=1)]
        centroids = fit_centroids(rest, FANS[-1])
        later.append(centroids)

    @F.arrow_udf("array<long>")
    def shards(vector: pa.Array, group: pa.Array, rows: pa.Array) -> pa.Array:
        points, keys = unit_rows(vector, sample.shape[1]), np.asarray(group).view(np.uint64)
        fans, depths = shard_plan(np.asarray(rows), overlap)
        out: list = [None] * len(points)
        for fan, depth in set(zip(fans.tolist(), depths.tolist())):
            who = np.flatnonzero((fans == fan) & (depths == depth))
            path, left = keys[who, None], points[who, None]
            for centroids in [first[fan], *later[:depth - 1]]:
                far = _distances(left.reshape(-1, left.shape[2]), centroids).reshape(*left.shape[:2], -1)
                near = np.argsort(far, axis=2, kind="stable")[:, :, :overlap]
                path = mix(path[:, :, None] * np.uint64(31) + near.astype(np.uint64) + np.uint64(1)).reshape(len(who), -1)
                left = (left[:, :, None] - centroids[near]).reshape(len(who), -1, left.shape[2])
            for k, row in zip(who, np.sort(path.view(np.int64), axis=1)):
                out[k] = row
        return pa.array(out, pa.list_(pa.int64()))

    return shards


def _build(beam: int) -> Callable:
    def build(block: pa.Table) -> pa.Table:
        """The neighbours of each vector of a block."""
        nodes = np.asarray(block["node"])
        order = np.argsort(mix(nodes.view(np.uint64)))
        nodes = nodes[order]
        graph = build_graph(unit_rows(block["embedding"].combine_chunks())[order], beam)
        return pa.table({"node": nodes, "neighbours": pa.array([nodes[row[row >= 0]] for row in graph], pa.list_(pa.int64()))})

    return build


def _graph(nodes: np.ndarray, neighbours: pa.Array) -> np.ndarray:
    """The neighbours that are in the block too, as places in ``nodes`` (ascending), padded with -1."""
    lengths, ids = np.diff(np.asarray(neighbours.offsets)), np.asarray(neighbours.flatten())
    place = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1)
    graph = np.full((len(nodes), max(1, int(lengths.max(initial=0)))), -1)
    graph[np.repeat(np.arange(len(nodes)), lengths), np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = \
        np.where(nodes[place] == ids, place, -1)
    return graph


def _settled_elsewhere(shard: int, a: pa.Array, b: pa.Array, found: np.ndarray) -> None:
    """Take out of ``found`` the pairs that share a shard with a lower key, which counts them."""
    flat = [(np.repeat(np.arange(len(x)), np.diff(np.asarray(x.offsets))), np.asarray(x.flatten())) for x in (a, b)]
    lower = np.unique(np.concatenate([keys[keys < shard] for _, keys in flat]))
    if not len(lower):
        return
    member = []
    for count, (row, keys) in zip((len(a), len(b)), flat):
        table = np.zeros((count, len(lower)), np.float32)
        table[row[keys < shard], np.searchsorted(lower, keys[keys < shard])] = 1
        member.append(table)
    for first in range(0, len(found), 1024):
        found[first:first + 1024] &= member[0][first:first + 1024] @ member[1].T == 0


def _search(least: float, beam: int) -> Callable:
    def search(pair: pa.Table) -> pa.Table:
        """Links between the vectors of two blocks of a shard, or inside one block: how many each has, and the least of its part."""
        pair = pair.combine_chunks().sort_by("node")
        shard, i, j = (pair[name][0].as_py() for name in ("shard", "i", "j"))
        block = np.asarray(pair["block"])
        points, queries = (pair.filter(pa.array(block == k)).combine_chunks() for k in (i, j))
        if not len(points) or not len(queries):
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "root")})
        nodes, whose = np.asarray(points["node"]), np.asarray(queries["node"])
        column = lambda table, name: table[name].combine_chunks()
        found = links_in_range(unit_rows(column(points, "embedding")), _graph(nodes, column(points, "neighbours")),
                               unit_rows(column(queries, "embedding")), least, beam, np.arange(len(nodes)) if i == j else None)
        if i == j:
            np.fill_diagonal(found, False)
        roots = {}
        for rows, columns in linked_groups(found):
            members = np.union1d(whose[rows], nodes[columns])
            roots.update(dict.fromkeys(members.tolist(), int(members[0])))
        _settled_elsewhere(shard, column(queries, "shards"), column(points, "shards"), found)
        links = dict(zip(whose.tolist(), (found @ np.asarray(points["copies"])).tolist()))
        if i != j:
            links.update(zip(nodes.tolist(), (np.asarray(queries["copies"]) @ found).tolist()))
        return pa.table({"node": pa.array(roots, pa.int64()), "links": pa.array([links[n] for n in roots], pa.int64()),
                         "root": pa.array(roots.values(), pa.int64())})

    return search


def _found_links(classes: DataFrame, sample: np.ndarray, largest: int, least: float, beam: int, overlap: int) -> DataFrame:
    """node, links (how many) and root, one row or several per vector that has links."""
    levels = int(shard_plan(np.array([largest]), overlap)[1][0])
    keyed = materialize(classes.withColumn("shards", _shards(overlap, sample, levels)("embedding", "group", "rows")), "sharded-vectors")
    dealt = keyed.select("*", F.explode("shards").alias("shard"))
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = dealt.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    graph = materialize(dealt.select("shard", "block", "node", "embedding").groupBy("shard", "block")
                        .applyInArrow(_build(beam), "node long, neighbours array<long>")
                        .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "vector-graph")
    pairs = (dealt.join(graph, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("shard", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies",
                     "embedding", "shards", "neighbours"))
    return materialize(pairs.groupBy("shard", "i", "j").applyInArrow(_search(least, beam), "node long, links long, root long"), "vector-links")


def _true_links(classes: DataFrame, audited: pa.Table, least: float) -> DataFrame:
    """How many links each of the ``audited`` vectors has, by comparing it with all others."""
    nodes, groups = np.asarray(audited["node"]), np.asarray(audited["group"])
    vectors = audited["embedding"].combine_chunks()
    width = int(np.diff(np.asarray(vectors.offsets)).max(initial=0))
    queries = unit_rows(vectors, width)

    def compare(batches):
        links = np.zeros(len(nodes), np.int64)
        for batch in batches:
            near = queries @ unit_rows(batch["embedding"], width).T >= least
            near &= (groups[:, None] == np.asarray(batch["group"])) & (nodes[:, None] != np.asarray(batch["node"]))
            links += near @ np.asarray(batch["copies"])
        yield pa.record_batch([pa.array(nodes), pa.array(links)], ["node", "truth"])

    return (classes.select("node", "group", "copies", "embedding").mapInArrow(compare, "node long, truth long")
            .groupBy("node").agg(F.sum("truth").alias("truth")))


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other vectors of the label with a cosine of ``least``
    or more, ``component_id`` is the smallest vec_id that links lead to, itself
    included, and that vector is kept.  Vectors of different lengths aren't
    linked.  Neither are those without a label, and null, all-zero or empty ones
    or ones with a null, NaN or infinite part: each is a component of its own.
    """
    good = vectors.filter(usable("embedding") & F.col("label").isNotNull())
    classes = (good.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
               .withColumn("group", F.xxhash64("label", F.size("embedding"))))
    classes = materialize(classes, "vector-classes")
    sizes = classes.groupBy("group").agg(F.count("*").alias("rows"))
    classes = classes.join(sizes, "group")
    some = classes.orderBy(F.xxhash64("node"), "node")
    sample = unit_rows(some.select("embedding").limit(FIT_SAMPLE).toArrow()["embedding"].combine_chunks())
    links = None
    if len(sample):
        largest = sizes.agg(F.max("rows")).first()[0]
        truth = materialize(_true_links(classes, some.select("node", "group", "embedding").limit(AUDIT_SAMPLE).toArrow(), least), "audit")
        for beam, overlap in EFFORTS:
            links = _found_links(classes, sample, largest, least, beam, overlap)
            known, all_ = truth.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").agg(F.sum("links"), F.sum("truth")).first()
            if (known or 0) >= LEAST_RECALL * all_:
                break
        else:
            warnings.warn(f"{known} of {all_} audited links between vectors were found")
    if links is None:
        found = classes.select("label", "embedding", "node", F.col("copies").alias("links"), F.col("node").alias("component"))
    else:
        parts = connected_components(links.select("node", "root")).withColumnRenamed("node", "part")
        found = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(parts, F.col("node") == F.col("part"), "left")
                 .select("label", "embedding", "node", (F.coalesce("links", F.lit(0)) + F.col("copies")).alias("links"),
                         F.coalesce("component", "node").alias("component")))
    return (vectors.select("vec_id", "label", "embedding").join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
