"""Word runs, conversation tries and vector search against brute force on made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tables import spark_bag
from tripfold.llm.prefix_trie import find_closes, prefix_trie
from tripfold.llm.rotated_codes import nearest
from tripfold.llm.word_runs import lyndon_lengths, periodic_runs, run_report, word_runs


def plain_runs(words, min_length, min_periods):
    """Every run, by comparing all words at all distances."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smallest = not any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if end > start and len(stretch) >= max(min_length, min_periods * period) and smallest:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths():
    rng = random.Random(3)
    for _ in range(300):
        word = [rng.randrange(3) for _ in range(rng.randrange(1, 15))]
        longest = [max(e - s for e in range(s + 1, len(word) + 1) if all(word[s:e] < word[m:e] for m in range(s + 1, e)))
                   for s in range(len(word))]
        assert lyndon_lengths(word) == longest


@pytest.mark.parametrize("min_length, min_periods", [(2, 2), (6, 3), (24, 3)])
def test_word_runs_equal_plain_search(min_length, min_periods):
    rng = random.Random(5)
    for _ in range(800):
        words = [rng.choice("abc") for _ in range(rng.randrange(45))]
        at, period = rng.randrange(45), rng.randrange(1, 8)
        words = [words[at + (i - at) % period] if i >= at + period else w for i, w in enumerate(words)]
        assert word_runs(words, min_length, min_periods) == plain_runs(words, min_length, min_periods)


def test_periodic_runs_on_odd_rows(spark):
    # Made-up texts for the test: refrains, odd white space, a very long text.
    song = " ".join(["la", "li", "lo"] * 10)
    rows = [(1, f"start {song}\tend", "x"), (1, f"start {song}\tend", "x"), (2, None, None), (None, "", None),
            (3, " \n", None), (4, "a b " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.id: r for r in periodic_runs(docs).collect()}
    assert [tuple(run) for run in got[1].runs] == [(1, 30, 3)] and got[1].collapsed == "start la li lo end"
    assert all(got[i].runs == [] and got[i].collapsed == "" for i in (2, None, 3))
    assert [tuple(run) for run in got[4].runs] == [(0, 100_000, 1)] and got[4].collapsed == "a b"
    report = run_report(docs).where("doc_id = 1").collect()
    assert len(report) == 2 and report[0][1:6] == (1, 1, 30, 3, 10_000)
    assert report[0].runs_sha256 == hashlib.sha256(b"1,30,3\n").hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0


def test_find_closes():
    rng = random.Random(7)
    for _ in range(50):
        steps, depth = [1], 1
        while depth:
            step = 1 if rng.random() < 0.52 and len(steps) < 900 else -1
            steps.append(step)
            depth += step
        stack, closes = [], {}
        for place, step in enumerate(steps):
            if step == 1:
                stack.append(place)
            else:
                closes[stack.pop()] = place
        opens = np.array(sorted(closes))
        assert find_closes(np.cumsum(steps), opens).tolist() == [closes[o] for o in opens.tolist()]


def plain_trie(convs):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows = Counter()
    for top, inside in members.items():
        below = [node for node in members if node[:len(top)] == top]
        ends = ",".join(str(c) for c in sorted(inside) if convs[c] == top)
        rows[min(members[top[:-1]]) if top else None, min(inside), len(top), len(inside), len(children[top]),
             sum(not children[node] for node in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
             hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def test_prefix_trie_equals_plain_search(spark):
    rng = random.Random(11)
    # Made-up chat turns for the test; a third of the conversations are equal.
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["hé", "b", ""])) for _ in range(rng.randrange(6))) for c in range(200)}
    convs |= {c: (("user", "same"), ("bot", "again")) for c in range(200, 1500, 13)}
    rows = [(c, turn, role or None, text or None, 0) for c, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    rows += [(c, None, "user", "not a turn", 0) for c in convs] + [(None, 1, "user", "nobody", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    got = prefix_trie(turns, shard_turns=40)
    columns = ["parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert spark_bag(got.select(columns)) == plain_trie(convs)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_nearest_equals_all_products(spark):
    rng = np.random.default_rng(13)
    # Made-up vectors for the test; a third of them are equal.
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5001, [], ""), (5002, [0.0] * 24, ""), (5003, [None] + [1.0] * 23, ""),
           (5004, [float("nan")] * 24, ""), (5005, [float("inf")] * 24, ""), (5006, [1.0, 2.0], ""), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(5)
    got = nearest(table, table.where("vec_id % 20 = 0 or vec_id > 4999"), k=10).collect()
    exact, right = vectors.astype(float) @ vectors.astype(float).T, 0
    by_query = defaultdict(list)
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query[row.query_id].append(row)
        assert row.score == pytest.approx(exact[row.query_id, row.id], abs=1e-12)
    assert set(by_query) == set(range(0, 3000, 20))
    for query, found in by_query.items():
        order = sorted((i for i in range(3000) if i != query), key=lambda i: (-round(exact[query, i], 9), i))[:10]
        assert [r.rank for r in found] == list(range(1, 11))
        right += len({r.id for r in found} & set(order))
    assert right >= 0.98 * 10 * len(by_query)
    few = table.where("vec_id < 4 or vec_id = 5006")
    assert nearest(few, few.where("vec_id in (1, 5006)")).count() == 3
    assert nearest(table.limit(0), table).count() == 0
