"""Spelling variants, ranked search and near-duplicate vectors against brute force.

All words, texts and vectors here are made up for the tests.
"""

import random
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pytest

from starcube.llm import proximity_graph, queries, ranked_search, spelling, vector_duplicates
from tests.conftest import data_root

TEXTS = [None, "", " \n", "short words only", "Ação AÇÃO ÀÉÎ×õöøù÷ " * 3, "x" * 50_000 + " " + "x" * 50_000, "one_two-three " * 2000,
         "Reading reading READING readings readnig", "reading" * 2 + " reading"]


# --- spelling variants ---


@pytest.mark.parametrize("drop", [0, 31, 2])
def test_words_are_counted_as_a_plain_loop_counts_them(spark, drop):
    docs = [(k, t) for k, t in enumerate(TEXTS * 5)]
    want = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc}:{run}".encode())
            if drop and h % drop == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += 1
    got = spelling.count_words(spark.createDataFrame(docs, "doc_id long, text string"), drop).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_forms_and_roots_equal_brute_force(spark):
    draw = random.Random(5)
    words = sorted({"".join(draw.choice("abñ") for _ in range(draw.randint(5, 8))) for _ in range(250)} | {"x" * n for n in (9999, 10_000, 10_001)})
    n = {w: draw.choice([2, 3, 30, 400, 5000, 60000]) for w in words}
    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(around[w], key=lambda v: (-n[v], v), default=None) for w in words}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.spelling_forms(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == [(w, form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in words]
    assert any(form[w] and form[form[w]] for w in words)


def test_no_words_give_no_forms(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.count_words(docs)).collect() == []


# --- ranked search ---


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_ranked_documents_match_sql(spark, table_set):
    folder = str(data_root() / table_set)
    sql = (Path(ranked_search.__file__).parent / "sql" / "ranked_documents.sql").read_text()
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    want = tables.sql(sql)
    got = queries.ranked_documents(spark, folder)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want.fetchall(), key=str)


def test_ranks_with_ties_odd_texts_and_many_query_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x z"), (2, None), (3, "Y!"), (0, "x z"), (4, ""), (5, "w " * 40_000)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "x, y"), ("b", None), ("c", ""), ("d", "nothing"), ("e", "W")], "item_id string, text string")
    want = [("a", 1, 3), ("a", 2, 0), ("a", 3, 1), ("e", 1, 5)]
    ranked = lambda *tables, **k: sorted((r.item_id, r["rank"], r.doc_id) for r in ranked_search.rank_documents(*tables, **k).collect())
    assert ranked(docs, items) == want
    assert ranked(docs, items, k=1) == [("a", 1, 3), ("e", 1, 5)]
    assert ranked(docs.limit(0), items) == ranked(docs, items.limit(0)) == ranked(docs, items.filter("text is null")) == []
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert ranked(docs, items) == want


def test_masks_are_left_out_only_if_they_cannot_reach_the_best():
    draw = np.random.default_rng(2)
    for _ in range(50):
        terms, docs, k = draw.integers(1, 20), draw.integers(1, 300), int(draw.integers(1, 12))
        tf = (draw.random((docs, terms)) < draw.random()) * draw.integers(1, 6, (docs, terms))
        m, weights = draw.integers(10, 400, docs), draw.integers(0, 9000, terms)
        scores = (weights * (10 ** 9 * tf // (1000 * tf + 8 * m[:, None]))).sum(axis=1)
        found, got = ranked_search.best_of_block(np.packbits(tf.T > 0, axis=1), tf.astype(np.int32), m, weights, 1, k)
        assert (scores[found] == got).all()
        order = [d for d in np.lexsort((np.arange(docs), -scores)) if scores[d] > 0][:k]
        assert set(order) <= set(found.tolist())


# --- near-duplicate vectors ---


def brute_force(rows, least):
    good = {k: np.array(v, float) / np.abs(v).max() for k, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    labels = {k: label for k, _, label in rows}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = {k: [j for j in good if k in good and j != k and labels[j] == labels[k] and len(good[j]) == len(good[k])
                 and cosine(good[j], good[k]) >= least] for k in labels}
    least_of = {k: k for k in labels}
    for _ in labels:
        least_of = {k: min([least_of[k], *(least_of[j] for j in links[k])]) for k in labels}
    return {k: (len(links[k]), least_of[k]) for k in labels}


@pytest.mark.parametrize("rows_in_block", [6000, 40])
def test_vector_links_equal_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", rows_in_block)
    draw = np.random.default_rng(1)
    rows = [[v.tolist(), int(draw.integers(2))] for v in draw.normal(size=(150, 8))]
    rows += [[(np.array(rows[k % 7][0]) + draw.normal(size=8) * 0.15).tolist(), rows[k % 7][1]] for k in range(150)]  # near ones
    rows += [[rows[k][0], rows[k][1]] for k in range(20)] + [[rows[3][0], rows[3][1]]] * 60  # equal ones
    rows += [[None, 1], [[], 1], [[0.0] * 8, 1], [[1.0, None] + [0.0] * 6, 1], [[float("nan")] + [1.0] * 7, 1], [[float("inf")] + [1.0] * 7, 1],
             [rows[0][0], None], [[1.0, 2.0], 1], [[2.0, 4.0], 1], [[1e200] * 8, 0], [[1e-200] * 8, 0]]
    rows = [(k, *rows[p]) for k, p in enumerate(draw.permutation(len(rows)))]
    got = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows, 0.93)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates.near_vectors(empty).collect() == []


def test_a_large_label_is_split_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 40)
    draw = np.random.default_rng(4)
    base = draw.normal(size=(1500, 16))
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.vstack([base, base[:300] + draw.normal(size=(300, 16)) * 0.05]))]
    assert vector_duplicates.shard_plan(np.array([1800]), 3)[1][0] == 2
    got = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    links = got.sort_values("vec_id").n_links.to_numpy()
    assert (links <= truth).all() and links.sum() >= 0.95 * truth.sum()


def test_search_in_a_graph_finds_what_is_in_range():
    draw = np.random.default_rng(3)
    points = draw.normal(size=(800, 12))
    points[400:] = points[:400] + draw.normal(size=(400, 12)) * 0.1
    points = draw.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    graph = proximity_graph.build_graph(points, 16)
    found = proximity_graph.range_search(points, graph, points, 0.93, 16, np.arange(800))
    truth = points @ points.T >= 0.93
    assert not (found & ~truth).any() and found.sum() >= 0.95 * truth.sum()
