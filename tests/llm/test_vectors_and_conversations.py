"""Neighbour search, hard negatives and conversation repair against brute force, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import conversations, hard_negatives, posting_lists

VECTORS = "vec_id long, embedding array<double>, label int, Score string, `list` int"


# ------------------------------------------------------------------ nearest neighbours

def clustered(n, seed=0):
    """Vectors of unequal length around a few centres, one of them repeated, and some that take no part."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, n)] + rng.normal(size=(n, 16)) * 0.4
    x[: n // 3] = x[0]
    rows = [(i, v.tolist(), int(i % 4), "x", 1) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    unusable = [(None, [1.0] * 16), (n + 1, None), (n + 2, [0.0] * 16), (n + 3, [nan] * 16), (n + 4, [None] * 16), (n + 5, [inf] * 16)]
    return x, [*rows, *[(i, v, 1, None, None) for i, v in unusable], rows[7]]


def test_neighbours_reach_the_recall_and_have_exact_scores(spark):
    x, rows = clustered(3000)
    found = posting_lists.nearest_neighbours(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding", F.col("vec_id") % 50 == 0, 10).collect()
    got = {}
    for query, rank, other, score in found:
        got.setdefault(query, {})[rank] = other
        assert score == pytest.approx(x[query] @ x[other], abs=1e-12)
    assert sorted(got) == list(range(0, 3000, 50))
    hits = 0
    for query, ranked in got.items():
        scores = (x * x[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:10]
        assert sorted(ranked) == list(range(1, 11)) and query not in ranked.values()
        hits += len(set(best) & set(ranked.values()))
        if query < 1000:  # equal vectors come in the order of their ids
            assert scores[ranked[1]] < scores[query] + 1e-9
    assert hits >= 0.9 * 10 * len(got)


def test_few_or_no_vectors_give_few_or_no_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0, "", 0), (1, [1.0], 0, "", 0), (2, None, 0, "", 0)], VECTORS)
    search = lambda t: [tuple(r) for r in posting_lists.nearest_neighbours(t, "vec_id", "embedding", F.col("vec_id") < 9, 5).collect()]
    assert sorted(search(table)) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert search(table.where("vec_id = 2")) == search(table.where("false")) == []


def test_graph_search_finds_the_nearest_centroids():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8))
    graph = posting_lists.CentroidGraph(points[:100])
    far = np.sqrt(posting_lists._squares(points, points[:100]))
    found = graph.near(points, 1.2)
    within = far <= 1.2 * far.min(axis=1)[:, None] + 1e-9
    assert (np.isfinite(found) & within).sum() >= 0.95 * within.sum()


# ------------------------------------------------------------------ hard negatives

def best_negatives(rows, k_positives, k_negatives):
    rows = {i: (label, np.array(v)) for i, label, v in rows if None not in (i, label, v)}
    ids, out = np.array(sorted(rows)), set()
    for anchor in ids[ids % 10 == 0]:
        label, v = rows[anchor]
        score = {i: int(rows[i][1] @ v) for i in ids if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if rows[i][0] == label][:k_positives]:
            p = score[positive]
            negatives = [i for i in order if rows[i][0] != label and 80 * p <= 100 * score[i] <= 100 * p][:k_negatives]
            out |= {(anchor, positive, rank, i, p, score[i]) for rank, i in enumerate(negatives, 1)}
    return out


@pytest.mark.parametrize("block_rows, group", [(2048, 1024), (7, 3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_rows, group):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", group)
    monkeypatch.setattr(hard_negatives, "ZONES_PER_GROUP", group)
    pick = np.random.default_rng(1)
    rows = [(i, int(pick.integers(0, 4)), pick.integers(-9, 10, 5).tolist()) for i in range(200)]
    rows += [(i, int(i % 3), [3, -2, 5, 1, 1]) for i in range(200, 260)]  # many ties
    rows += [(300, None, [1] * 5), (310, 1, None), (None, 1, [1] * 5), (320, 99, [2] * 5)]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, rows[3]]], "id long, label int, vector array<long>, `block` int")
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("id") % 10 == 0, 3, 4, 80).collect()]
    assert len(got) == len(set(got)) and set(got) == best_negatives(rows, 3, 4)


def test_no_candidates_give_no_negatives(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(table, F.col("id") % 10 == 0, 3, 4, 80).count() == 0


def test_hilbert_neighbours_differ_by_one_step():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(grid, 3)
    walk = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


# ------------------------------------------------------------------ conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """Faults, cost, edits and repaired lines of one conversation, by going through all edits backwards."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    def with_inserts(best):
        once = {s: min(best[s], (3 + best[FOLLOWS[s]][0], "I" + best[FOLLOWS[s]][1])) for s in FOLLOWS}
        return {s: min(once[s], (3 + once[FOLLOWS[s]][0], "I" + once[FOLLOWS[s]][1])) for s in FOLLOWS}

    best = with_inserts({"": (0, ""), "a": (0, ""), "s": (10**9, ""), "u": (10**9, "")})
    for (role, _), fault in zip(reversed(turns), reversed(faults)):
        row = {}
        for state, (cost, edits) in best.items():
            options = [(cost + 4, "D" + edits)]
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                if role[:1] == FOLLOWS[state] or (state, role[:1]) == ("", "s"):
                    options.append((more + best[role[0]][0], "K" + best[role[0]][1]))
                options.append((3 + more + best[FOLLOWS[state]][0], "R" + best[FOLLOWS[state]][1]))
            row[state] = min(options)
        best = with_inserts(row)
    cost, edits = best[""]
    lines, state, at = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(at)
        if edit != "D":
            state = role[0] if edit == "K" else FOLLOWS[state]
            lines.append(f"{role if edit == 'K' else NAMES[state]}:{text}")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


@pytest.mark.parametrize("chunk_bits, look_ahead", [(12, 64), (1, 1)])
def test_repairs_equal_brute_force(spark, monkeypatch, chunk_bits, look_ahead):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    monkeypatch.setattr(conversations, "LOOK_AHEAD", look_ahead)
    pick, made = random.Random(4), {}
    for conv in range(60):  # made-up turns: short texts, so that many repeat
        roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
        made[conv] = [(pick.choice(roles), pick.choice(["", " \n", "a.", "b.", "c?", "d", "e! ", "é"]) + pick.choice(["", str(pick.random()) + "."])) for _ in range(pick.randint(1, 30))]
    rows = [(c, 2 * t, *turn, "x") for c, turns in made.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `At` string").repartition(5)
    got = {r[0]: tuple(r)[2:] for r in conversations.reports(table, table).collect()}
    assert got == {c: cheapest_repair(turns) for c, turns in made.items()}


def test_repair_of_nulls_repeats_and_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = [(1, None, None, None), (1, 0, "user", "hi."), (1, 0, "user", "hi."), (1, 3, "assistant", "yes."), (None, 5, "user", "no.")]
    table = spark.createDataFrame(turns, schema)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    listed = spark.createDataFrame([*turns, (7, 0, "", "")], schema)
    got = sorted((tuple(r) for r in conversations.reports(table, listed).select(*names).collect()), key=str)
    assert got == [(1, 2, 1, 1, 0, 2, 8, "DKDK"), (7, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 3, "KI")]
    assert conversations.reports(table.where("false"), table.where("false")).count() == 0


def test_one_long_conversation_is_cut_into_chunks(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(9000)]
    del turns[4000]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    assert tuple(conversations.reports(table, table).first())[2:] == cheapest_repair(turns)
