"""Benchmark passages, quality and toxicity: brute force and held-out accuracy."""

import random
import re
from collections import Counter

import pytest

from tables import data_dir
from tripfold.llm import queries
from tripfold.llm.decontaminate import contaminated, contamination, without_benchmark
from tripfold.llm.quality_model import quality_scores
from tripfold.llm.quality_rules import STEPS, choose_cutoffs, counts_of, quality_verdicts
from tripfold.llm.toxicity import signals_of, toxicity_scores, without_toxic

ODD = [(None, "no id"), (901, None), (902, ""), (903, "word " * 50_000), (904, " \t\n"), (904, " \t\n")]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_hits(docs, items, window=13):
    wanted = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1) if words else ():
            wanted.setdefault(tuple(words[at:at + size]), set()).add(item)
    sizes = {len(w) for w in wanted}
    found = []
    for ident, text in docs:
        words, hit, met = words_of(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if owners := wanted.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    met |= owners
        found.append((ident, len(words), len(hit), sorted(x for x in met if x is not None)))
    return sorted(found, key=str)


def benchmark_rows():
    """Made-up texts and items over few words, so that many windows match."""
    rnd = random.Random(4)
    text = lambda n: " ".join(rnd.choice(["Alpha", "beta,", "gamma9", "déjà"]) for _ in range(n))
    items = [("a", text(30)), ("b", text(13)), ("c", text(5)), ("d", "unseen word"), ("e", ""), ("f", None), (None, text(20)), ("a", text(14))]
    docs = [(i, text(rnd.randint(0, 60)) + " x " + (rnd.choice(items)[1] or "") + " " + text(3)) for i in range(50)]
    return [*docs, *ODD], items


def test_benchmark_hits_equal_brute_force(spark):
    docs, items = benchmark_rows()
    found = contamination(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                          spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()), key=str) == brute_hits(docs, items)


def test_longest_matches_equal_brute_force(spark):
    docs, items = benchmark_rows()
    passage = " ".join(f"w{i}" for i in range(200))
    items = [*items, ("long", f"before {passage} after")]
    docs = [*docs, *((1000 + i, f"copy {i} of {passage} ends") for i in range(5)), *((2000 + i, docs[0][1]) for i in range(5))]
    runs = {}
    for item, text in items:
        words = words_of(text)
        runs.setdefault(item, set()).update(tuple(words[a:b]) for b in range(len(words) + 1) for a in range(b))
    every = set().union(*runs.values())
    found = contamination(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1),
                          spark.createDataFrame(items, "item_id string, text string")).collect()
    texts = dict(docs)
    for row in found:
        words, most = words_of(texts[row["id"]]), 0
        for at in range(len(words)):
            while at + most < len(words) and tuple(words[at:at + most + 1]) in every:
                most += 1
        assert row["longest"] == (most if most > 1 else 0)  # the shortest item has two words
        if row["longest"]:
            assert tuple(words[row["longest_at"]:][:most]) in runs[row["longest_item"]]
    assert sum(row["longest"] == 200 for row in found) == 5


def test_contaminated_rows_go(spark):
    docs, items = benchmark_rows()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    kept = without_benchmark(frame, bench)
    assert kept.columns == frame.columns
    clean = [i for i, n, hit, _ in brute_hits(docs, items) if not (hit and 20 * hit >= n)]
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(clean, key=str)
    assert without_benchmark(frame, bench.limit(0)).count() == len(docs)
    assert contamination(frame.limit(0), bench).where(contaminated()).count() == 0


@pytest.mark.parametrize("query,label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_accuracy(spark, query, label):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).dropna()
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    right = Counter((r[0], r[0] == r[1]) for r in rows)
    for kind in (0, 1):  # each class on its own, so guessing the larger one does not pass
        assert right[kind, True] >= 0.8 * (right[kind, True] + right[kind, False]) > 0


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_scores_of_odd_rows_and_missing_labels(spark, scores):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string")
    labels = spark.createDataFrame([(901, None, None), (None, 1, 1)], "doc_id bigint, toxic int, quality int")
    found = scores(docs, labels).collect()
    assert len(found) == len(ODD) and {(r["score"], r["predicted"]) for r in found} == {(0.0, 0)}
    assert scores(docs.limit(0), labels).count() == 0


def test_insults_count_in_disguise():
    # Made-up insults for the test.
    plain, hidden, spelled = (signals_of(t) for t in ("you are an idiot today", "you are an 1d10t today", "you i d i o t !"))
    assert plain[0] == hidden[0] > 0 and plain[3] == 0 < hidden[3] and spelled[0] > 0
    assert not any(signals_of(None)) and not any(signals_of("   "))


def test_toxic_rows_go_and_null_texts_stay(spark):
    # Made-up abuse for the test.
    rnd = random.Random(2)
    text = lambda bad: " ".join(rnd.choice(["sun", "tree", "river", "you", "walk"] + ["idiot", "moron"] * bad) for _ in range(40))
    rows = [(i, text(i % 3 == 0), "s") for i in range(240)] + [(999, None, "s"), (None, "calm water", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id bigint, toxic int")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(240) if i % 3} | {999, None}


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")) if words else 0, len(lines) - len(set(lines)), len(repeated)]


def test_rule_counts_equal_brute_force():
    rnd = random.Random(6)
    texts = ["".join(rnd.choice(["a ", "b ", "é ", "#", "\n", "\t", "ab ", "\x1f"]) for _ in range(rnd.randint(0, 80))) for _ in range(300)]
    for text in [None, "", " ", *texts]:
        assert counts_of(text)[:5] == brute_counts(text)


def test_cutoffs_hold_their_risk():
    steps = {(0, "symbols"): {0: 5000, 10: 60, 30: 20}, (1, "symbols"): {0: 20}}
    cutoffs = choose_cutoffs(steps, risk=0.02, error=0.05)
    assert cutoffs == {(0, "symbols"): 11}  # 80 of 5,080 are too close to 2%, and 20 texts prove nothing
    assert choose_cutoffs({}, 0.02, 0.05) == {} and STEPS > 11


def test_verdicts_without_labels_use_the_base_rule(spark):
    docs = spark.createDataFrame([*ODD, (1, " ".join(map(str, range(80))))], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["id"] for r in quality_verdicts(docs, labels).where("kept").collect()] == [1]
