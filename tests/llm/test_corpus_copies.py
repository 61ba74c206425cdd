"""Repeated passages and near duplicates against brute force on made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tripfold.llm.induced_sort import descending_suffixes
from tripfold.llm.order_minhash import COUNTERS, drop_near_duplicates, near_duplicate_classes, rarest_of, shingles_of, similarity
from tripfold.llm import suffix_dedup
from tripfold.llm.suffix_dedup import LENGTH, cut_repeats, without_repeats

LAST = 2**63 - 1


def passages(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, with nulls, repeated rows and ids."""
    rnd = random.Random(seed)
    pool = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(30, 120))) for _ in range(12)]
    rows = [(i, "".join(rnd.choice([*pool, "x" * rnd.randint(0, 90), str(rnd.random())]) for _ in range(rnd.randint(0, 8))))
            for i in range(60)]
    return [*rows, rows[5], (7, rows[9][1]), (None, rows[11][1]), (70, None), (71, ""), (72, "x" * 500), (73, "x" * 49)]


def brute_cut(rows):
    first = {}
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for at in range(len(text) - LENGTH + 1):
            piece = text[at:at + LENGTH]
            first[piece] = min(first.get(piece, i), i)
    found = []
    for (i, text), (own, _) in zip(data, rows):
        gone = bytearray(len(text))
        for at in range(len(text) - LENGTH + 1):
            if first[text[at:at + LENGTH]] < i:
                gone[at:at + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, cut in zip(text, gone) if not cut)
        spans = sum(cut and not (at and gone[at - 1]) for at, cut in enumerate(gone))
        found.append((own, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def test_cut_equals_brute_force(spark):
    rows = passages()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    cut = cut_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    found = sorted(map(tuple, cut.collect()), key=str)
    assert found == brute_cut(rows)
    assert sum(r[2] for r in found) > 0


def test_text_around_a_frequent_phrase_is_dealt_out():
    rng = np.random.default_rng(7)
    letters = rng.integers(97, 123, 1 << 20, np.uint8)
    start, _, value, _ = suffix_dedup.anchors(letters, np.array([0, len(letters)]))
    phrase = letters[start[value.argmin()] + 30:][:20]  # anchors all strings it stands in
    docs = rng.integers(97, 123, (30_000, 55), np.uint8)
    docs[:, 18:38] = phrase
    docs[-100:] = docs[:100]
    shards, size = 8, 10_000
    blocks = [{"block": i, "text": docs[i * size:(i + 1) * size].tobytes(), "bounds": (np.arange(size + 1) * 55).tobytes(),
               "ids": np.arange(i * size, (i + 1) * size).tobytes()} for i in range(3)]
    sent = pa.Table.from_batches(suffix_dedup._send_anchors(1)(iter([pa.RecordBatch.from_pylist(blocks)])))
    for reply in suffix_dedup._shared_anchors(sent).to_pylist():
        blocks[reply["block"]]["anchored"] = [reply]
    pieces = pa.Table.from_batches(suffix_dedup._send_pieces(1, shards)(iter([pa.RecordBatch.from_pylist(blocks)])))
    loads = [sum(len(row["text"]) for row in pieces.to_pylist() if row["part"] == shard) for shard in range(shards)]
    assert max(loads) < 1.2 * sum(loads) / shards
    judged = [suffix_dedup._judged(pieces.filter(pa.array([p == shard for p in pieces["part"].to_pylist()]))).to_pylist() for shard in range(shards)]
    removed = [suffix_dedup.repeated_bytes(block, suffix_dedup._anchor_states(block, 1, row["anchored"]), shards,
                                           [r for part in judged for r in part if r["block"] == row["block"]])
               for row in blocks for block in [suffix_dedup.Block(row["text"], row["bounds"], row["ids"])]]
    assert np.flatnonzero(np.concatenate(removed)).tolist() == list(range((30_000 - 100) * 55, 30_000 * 55))


def test_cut_keeps_rows_and_clashing_columns(spark):
    text = "the same long passage that stands in both of these texts, word for word"
    docs = spark.createDataFrame([(1, text, "a", 1), (2, text, None, 2), (3, None, "c", 3)],
                                 "doc_id bigint, text string, block string, kept int")
    out = without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, text, "a", 1), (2, "", None, 2), (3, None, "c", 3)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_suffixes_come_in_order_with_spilled_queues(tmp_path):
    rnd = np.random.default_rng(5)
    text = np.append(np.tile(rnd.integers(1, 4, 700), 3), 0)
    batches = list(descending_suffixes(text, 20, memory=2000, folder=str(tmp_path)))
    places, common = map(np.concatenate, zip(*batches))
    heads = [tuple(text[p:p + 20]) for p in places]
    assert sorted(places.tolist()) == list(range(len(text)))
    assert heads == sorted(heads, reverse=True)
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert common[1:].tolist() == [shared(a, b) for a, b in zip(heads, heads[1:])]


def near_copies(spark):
    """Made-up texts: groups that differ in one word, and texts on their own."""
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    rows, expected = [], {}
    for group in range(12):
        base, first = rnd.choices(words, k=150), len(rows)
        for copy in range(1 + group % 5):
            text = list(base)
            if copy:
                text[rnd.randrange(150)] = f"new{copy}"
            expected[len(rows)] = first
            rows.append((len(rows), " ".join(text)))
    n = len(rows)
    rows += [(n, rows[3][1]), (n + 1, None), (n + 2, ""), (n + 3, " \n"), (n + 4, None), (n + 5, "one two"), (n + 6, "one two")]
    expected |= {n: expected[3], **{n + i: n + i for i in range(1, 6)}, n + 6: n + 5}
    return spark.createDataFrame(rows, "doc_id bigint, text string"), expected


def test_near_duplicate_classes(spark):
    docs, expected = near_copies(spark)
    found = {r["id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == expected


def test_one_row_of_each_class_stays(spark):
    docs, expected = near_copies(spark)
    rows = docs.unionByName(docs.where("doc_id = 0"))  # a repeated row
    kept = drop_near_duplicates(rows)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_longer_text_is_linked_by_its_only_similar_one(spark):
    """Many versions of an article, of which one is similar to a longer text."""
    rows, expected = [], {}
    for family in range(3):
        first, article = len(rows), [f"f{family}w{i}" for i in range(600)]

        def version(*changes: tuple[int, int, str]) -> list[str]:
            text = list(article)
            for at, size, name in changes:
                text[at:at + size] = [f"f{family}{name}{i}" for i in range(size)]
            return text

        inserts = [(100, 26, "left"), (400, 26, "right")]
        texts = [version(inserts[i % 2], (200 + 3 * i, 1, f"own{i}n")) for i in range(40)]
        texts += [version((550, 14, "middle")), article + [f"f{family}more{i}" for i in range(90)]]
        shingles = [shingles_of(" ".join(text)).tolist() for text in texts]
        assert [i for i in range(41) if similarity(shingles[i], shingles[41]) >= 0.8] == [40]
        assert all(similarity(shingles[i], shingles[40]) >= 0.8 for i in range(40))
        rows += [(first + i, " ".join(text)) for i, text in enumerate(texts)]
        expected |= {first + i: first for i in range(len(texts))}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == expected


def test_similarity_depends_on_order():
    a = list(range(100))
    assert similarity(a, a) == 1.0
    assert similarity(a, a[:90]) == 0.9
    assert similarity(a, a[50:] + a[:50]) < 0.8
    assert similarity(a, []) == 0.0


def test_rare_keys_join_every_similar_pair():
    rng = random.Random(5)
    quoted = [f"q{i}" for i in range(60)]
    counts = np.random.default_rng(5).integers(0, 9, COUNTERS).astype(np.uint32)
    similar = 0
    for _ in range(1500):
        a = quoted[:rng.randint(1, 60)] + [f"w{rng.randint(0, 30)}" for _ in range(rng.randint(0, 60))]
        cut = rng.randint(0, 12)
        b = a[cut:] + [f"x{rng.randint(0, 9)}" for _ in range(rng.randint(0, 6))]
        a, b = " ".join(a), " ".join(b)
        if similarity(shingles_of(a).tolist(), shingles_of(b).tolist()) >= 0.8:
            similar += 1
            keys, others = set(rarest_of(a, counts)), set(rarest_of(b, counts))
            filed = {k | 1 for k in keys | others if k % 2 == 0}
            assert filed & {k | 1 for k in keys} & {k | 1 for k in others}
    assert similar > 300
    assert rarest_of(None, counts) == rarest_of("", counts) == []


def test_blocks_hold_several_megabytes(spark):
    docs = spark.range(300).coalesce(1).selectExpr("id AS doc_id", "repeat(md5(string(id)), 320) AS text")
    assert suffix_dedup._packed(docs, "doc_id", "text").count() == 1
