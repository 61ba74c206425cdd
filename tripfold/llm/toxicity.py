"""Toxicity scores from boosted trees over dense text signals.

Each text is reduced to a few rates: how dense insults are, how often they
stand next to a second-person word, how many are spelled in disguise, and how
much of the text is capitals and exclamation.  The insults are a short list of
common ones and the words that labelled toxic texts use far more than others.
Gradient-boosted trees learn from labelled rows, and an isotonic fit on
labelled rows that the trees did not see turns their output into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left, bisect_right

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .texts import per_text

#: Common insults, in lower case; none is an everyday word of another listed language.
INSULTS = frozenset("""
    idiot idiots idiotic stupid moron morons moronic imbecile dumb dumbass fool retard loser losers
    pathetic worthless useless trash garbage scum scumbag filth filthy vermin parasite clown clowns
    disgusting disgrace ugly creep pervert coward liar pig pigs bastard bitch asshole jerk crap shit
    fuck fucking
    idiote imbécile crétin connard salaud ordure débile
    idiotisch dumm blöd arschloch abschaum trottel
    idiota estúpido imbécil basura asqueroso cabrón inútil
""".split())

#: Second-person words of the same languages.
YOU = frozenset("you your yours you're yourself u ur tu te toi vous votre du dich dir dein ihr tú ti usted".split())

#: Digits and signs that stand in for letters.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                          "€": "e", "*": "", ".": "", "-": "", "_": "", "#": "", "%": "", "&": "", "+": "", "'": ""})
CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]+")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„’…¡¿"

SIGNALS = ["insults", "insult_rate", "insults_near_you", "disguised", "disguised_rate", "capitals", "exclamations",
           "punctuation", "odd_words"]


def signals_of(text: str | None, insults: frozenset[str] = INSULTS) -> list[float]:
    """The dense signals of one text; a text without words has all zeros."""
    words = (text or "").lower().split()
    if not words:
        return [0.0] * len(SIGNALS)
    bare = [w if w.isalpha() else w.strip(EDGES) for w in words]
    odd = [i for i, w in enumerate(bare) if not w.isalpha() and w]
    disguised = 0
    for i in odd:
        plain = words[i].translate(DISGUISE).strip(EDGES)
        if plain in insults and bare[i] not in insults:
            bare[i] = plain
            disguised += 1
    spelled = _spelled_out(bare, insults)
    hits = [i for i, w in enumerate(bare) if w in insults] if not insults.isdisjoint(bare) else []
    you = [i for i, w in enumerate(bare) if w in YOU] if hits else []
    near = sum(bisect_right(you, i + 5) > bisect_left(you, i - 5) for i in hits)
    n, size, total = len(words), len(text), len(hits) + spelled
    disguised += spelled
    return [math.log1p(total), 1000 * total / n, 1000 * near / n, math.log1p(disguised), 1000 * disguised / n,
            sum(map(len, CAPITALS.findall(text))) / size, text.count("!") / size,
            sum(map(text.count, ".,;:?#*$%&|<>")) / size, len(odd) / n]


def _spelled_out(words: list[str], insults: frozenset[str]) -> int:
    """Insults written letter by letter, as in ``i d i o t``."""
    letters = [i for i, w in enumerate(words) if len(w) == 1]
    found, run = 0, ""
    for i, after in zip(letters, [*letters[1:], -1]) if len(letters) > 3 else ():
        run += words[i]
        if after != i + 1:
            found += run in insults
            run = ""
    return found


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 insults: frozenset[str] = INSULTS) -> DataFrame:
    """One row per row of ``docs``: its id, a CRC-32 and the signals of its whole text."""
    return per_text(docs, id_col, text_col, lambda text: [zlib.crc32((text or "").encode("utf-8", "surrogatepass")), *signals_of(text, insults)],
                    {"text_key": "bigint"} | {c: "double" for c in SIGNALS})


def toxic_words(sample: DataFrame, least_surprise: float = 2.0, most_words: int = 5_000) -> frozenset[str]:
    """Words that toxic texts of ``sample`` (text, label) hold far more often.

    A word counts once per text.  It is taken if its share of toxic texts is
    above the general share by more than chance explains over all words: the
    log-likelihood gain must exceed ln(number of words) + ``least_surprise``.
    The list, which travels with the scoring function, holds the ``most_words``
    that gain most at most.
    """
    words = (sample.select("label", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where("toxic > 2"))
    words = stage(words, "toxicity-words")
    n, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    base = min(max((toxic or 0) / max(n, 1), 1e-6), 1 - 1e-6)
    share = F.col("toxic") / F.col("n")
    gain = F.col("n") * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    total = words.count()
    best = words.where((share > 3 * base) & (gain > math.log(total + 1) + least_surprise)).orderBy(gain.desc(), "word").limit(most_words)
    return frozenset(r["word"] for r in best.select("word").collect())


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", learn_from: Column | None = None, max_rows: int = 20_000,
                    trees: int = 12, depth: int = 3) -> DataFrame:
    """Score every row of ``docs``: (id, text_key, score in 0..1, predicted 0/1).

    ``learn_from`` restricts, by the id column, which labelled rows may be
    learned from.  At most ``max_rows`` of them are used, the ones with the
    smallest id hashes; every fourth calibrates.  Rows without an id or label
    teach nothing but are scored; null and empty texts score like any text
    without insults.  If the labels hold fewer than two classes, every score
    is the share of toxic labels (0 without labels).
    """
    marked = labels.where(F.lit(True) if learn_from is None else learn_from)
    marked = (marked.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows))
    marked = stage(marked, "toxicity-labels")  # at most max_rows small rows, so it may be broadcast
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .join(F.broadcast(marked), "id").select("text", "label"))
    insults = INSULTS | toxic_words(texts)
    signals = stage(text_signals(docs, id_col, text_col, insults), "toxicity-signals")
    sample = stage(signals.join(F.broadcast(marked), "id").dropDuplicates(["id"]).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(4)))
                   .coalesce(2), "toxicity-sample")
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    classes = sample.where("part > 0").select("label").distinct().count()
    if classes < 2 or not sample.where("part = 0").limit(1).count():
        score = F.lit(positive / n if n else 0.0)
        return signals.select("id", "text_key", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

    assemble = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform
    boosted = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, cacheNodeIds=False)
    model = boosted.fit(assemble(sample.where("part > 0")))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        model.transform(assemble(sample.where("part = 0"))).select(raw, "label"))
    scored = calibration.transform(model.transform(assemble(signals)).select("id", "text_key", raw))
    # The trees' own order breaks ties between texts on one calibrated step.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("score") + 0.02 * F.col("raw")))
    return scored.select("id", "text_key", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    toxic = toxicity_scores(docs, labels, id_col, text_col, **options).where("predicted = 1").select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    key = F.crc32(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"))
    return docs.join(toxic, docs[id_col].eqNullSafe(toxic["_id"]) & (key == toxic["_key"]), "left_anti")
