"""Quality rules whose cutoffs keep the risk of rejecting good texts bounded.

Each rule rejects texts that lie beyond a cutoff of one measure.  Cutoffs are
chosen per stratum of text length on labelled texts: the strictest one for
which an exact binomial test still shows that it rejects at most the allowed
share of good texts.  The test's error level is divided by the number of all
tests made, so the guarantee holds for all strata and rules together.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .texts import per_text

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_top_word"]
SYMBOLS = "#*$%&|<>"
#: Upper word counts of the length strata; the last one is open.
STRATA = (150, 600)
#: Each measure is cut into so many steps of its range.
STEPS = 50


def counts_of(text: str | None) -> list[int]:
    """Word, symbol and repetition counts of one text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words inside three-word windows that the text holds twice or more.
    """
    if not text:
        return [0] * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split on exactly the ASCII white space
    if not words:
        return [0] * len(COUNTS)
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    windows = list(zip(words, words[1:], words[2:]))
    repeated, end = 0, 0
    if len(windows) > len(seen := set(windows)):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    del seen
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), sum(lines.values()) - len(lines), repeated,
            capitals, Counter(words).most_common(1)[0][1]]


def _measures() -> dict[str, Column]:
    """The rules' measures, scaled to 0..1; higher is worse."""
    chars, words = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.least(F.lit(1.0), 2 * F.col("n_symbols") / chars),
        "repeats": F.col("n_repeat_words") / words,
        "capitals": F.least(F.lit(1.0), F.col("n_capitals") / chars),
        "top_word": F.col("n_top_word") / words,
    }


def _at_most(successes: int, trials: int, share: float) -> float:
    """Probability of so many or fewer successes in a binomial trial."""
    log = lambda k: (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                     + k * math.log(share) + (trials - k) * math.log1p(-share))
    total, k = 0.0, successes
    while k >= 0 and (term := math.exp(log(k))) > 1e-18 * (total or 1e-300):
        total, k = total + term, k - 1
    return min(total, 1.0)


def choose_cutoffs(counts: dict[tuple[int, str], dict[int, int]], risk: float, error: float) -> dict[tuple[int, str], int]:
    """The lowest safe step for each (stratum, rule).

    ``counts`` holds the number of good texts at each step of a measure.  A
    rule whose every step is too risky gets no cutoff.
    """
    level = error / max(len(counts) * STEPS, 1)
    cutoffs = {}
    for key, steps in counts.items():
        total, above = sum(steps.values()), 0
        for step in range(STEPS, 0, -1):
            above += steps.get(step, 0)
            if _at_most(above, total, risk) > level:
                break
            cutoffs[key] = step
    return cutoffs


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Columns: id, the counts of :func:`counts_of`, base_failed (under 50 words,
    or more than half of the words repeated), stratum, rejected_by (the first
    rule whose cutoff the text reaches, or null) and kept.  ``risk`` bounds
    the share of good texts that all rules together reject in a stratum, with
    probability 1 - ``error`` over all strata; each rule gets an equal part of it.  Without enough
    labelled texts a stratum has no cutoffs and only the base rule acts.  Null
    and empty texts have zero counts and fail the base rule.
    """
    measures = _measures()
    stratum = sum((F.col("n_words") > limit).cast("int") for limit in STRATA)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stage(per_text(docs, id_col, text_col, counts_of, {c: "bigint" for c in COUNTS})
                    .withColumn("base_failed", failed).withColumn("stratum", stratum), "quality-counts")
    step = lambda measure: F.floor(measure * STEPS).cast("int")
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).dropna().distinct()
    found = (counted.where("not base_failed").join(good, "id")
             .select("stratum", F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), step(m).alias("step"))
                                                    for k, m in measures.items()))).alias("x"))
             .groupBy("stratum", "x.rule", "x.step").count().collect())
    steps: dict[tuple[int, str], dict[int, int]] = {}
    for of, rule, at, n in found:
        steps.setdefault((of, rule), {})[at] = n
    rejected = [F.when((F.col("stratum") == of) & (step(measures[rule]) >= at), F.lit(rule))
                for (of, rule), at in sorted(choose_cutoffs(steps, risk / len(measures), error).items())]
    verdict = counted.withColumn("rejected_by", F.coalesce(*rejected, F.lit(None).cast("string")))
    return verdict.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
