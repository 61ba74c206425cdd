"""Text quality scores from a regularised quadratic discriminant.

Every text becomes a vector of transformed statistics.  Each quality class is
modelled as a normal distribution whose covariance is shrunk towards the
common one and towards its diagonal.  The score is the posterior share of the
good class, from the difference of the two Mahalanobis log-densities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .texts import per_text

STATISTICS = ["length", "word_length", "word_spread", "capitals", "symbols", "odd_words", "repeats", "top_word",
              "variety", "repeated_lines", "stops"]
CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]+")
EDGES = ".,;:?\"'()"


def statistics_of(text: str | None) -> list[float]:
    """Transformed statistics of one text; all zeros without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    counts, sizes = Counter(words), np.fromiter(map(len, words), float, n)
    lines = [x for x in text.split("\n") if x]
    share = lambda count, of: math.log(0.002 + count / of)
    return [math.log(n), math.log(sizes.mean()), math.log(0.2 + sizes.std()),
            share(sum(map(len, CAPITALS.findall(text))), size),
            share(sum(map(text.count, "#*$%&|<>!=_{}~^")), size),
            share(sum(not w.strip(EDGES).isalnum() for w in counts.elements()), n),
            share(sum(a == b for a, b in zip(words, words[1:])), n),
            share(counts.most_common(1)[0][1] - 1, n), math.log(len(counts)) - 0.8 * math.log(n),
            share(len(lines) - len(set(lines)), max(len(lines), 1)), share(sum(map(text.count, (". ", ", "))), n)]


class Discriminant:
    """Two shrunken normal distributions, kept as means and Cholesky factors."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrink: float, ridge: float):
        """``moments``: by class its row count, sums, and sums of products."""
        total = sum(n for n, _, _ in moments.values())
        means = {k: s / n for k, (n, s, _) in moments.items()}
        spread = {k: p / n - np.outer(means[k], means[k]) for k, (n, _, p) in moments.items()}
        pooled = sum(n * spread[k] for k, (n, _, _) in moments.items()) / total
        self.parts = {}
        for k, (n, _, _) in moments.items():
            own = 1 / (1 + shrink * len(pooled) / n)  # few rows: rather the pooled covariance
            cov = own * spread[k] + (1 - own) * pooled
            cov = (1 - ridge) * cov + ridge * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(pooled))
            factor = np.linalg.cholesky(cov)
            self.parts[k] = (means[k], np.linalg.inv(factor), -np.log(np.diag(factor)).sum() + math.log(n / total))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior share of class 1 for each row."""
        density = {k: c - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1)
                   for k, (mean, inverse, c) in self.parts.items()}
        # Normal tails exaggerate certainty, so the difference is tempered.
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / 2, -30, 30)))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", learn_from: Column | None = None,
                   shrink: float = 5.0, ridge: float = 0.05) -> DataFrame:
    """Score every row of ``docs``: (id, score in 0..1, predicted 0/1).

    All labelled rows that ``learn_from`` admits are learned from: their class
    moments are summed on the executors.  Rows without an id or label teach
    nothing but are scored; null and empty texts are scored by their zero
    vector.  With fewer than two labelled classes every score is the share of
    good labels (0 without labels).
    """
    vectors = stage(per_text(docs, id_col, text_col, statistics_of, {c: "double" for c in STATISTICS}), "quality-statistics")
    marked = labels.where(F.lit(True) if learn_from is None else learn_from)
    marked = marked.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
    sums = (vectors.join(marked, "id").groupBy("label")
            .agg(F.count("*"), *(F.sum(c) for c in STATISTICS),
                 *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs)).collect())
    moments = {}
    for label, n, *values in sums:
        products = np.zeros((len(STATISTICS),) * 2)
        for (i, j), v in zip(pairs, values[len(STATISTICS):]):
            products[i, j] = products[j, i] = v
        moments[label] = (n, np.array(values[:len(STATISTICS)]), products)
    if set(moments) != {0, 1}:
        known = sum(m[0] for m in moments.values())
        score = F.lit(moments[1][0] / known if 1 in moments else 0.0)
        return vectors.select("id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    model = Discriminant(moments, shrink, ridge)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(np.column_stack([c.to_numpy() for c in batch.columns[1:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["id", "score", "predicted"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", *STATISTICS).mapInArrow(scored, f"id {kind}, score double, predicted int")
