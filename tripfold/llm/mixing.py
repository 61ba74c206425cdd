"""Mix sources to target shares of tokens by entropy balancing.

Each source has a token target.  Among all document rates that meet it, the
ones closest to taking every document once have an exponential form: a rate is
``exp(tilt * size)``, at most two.  The tilt of each source solves a convex
dual with one constraint, found by Newton steps on a histogram of its document
sizes.  Rates are then rounded into whole copies, from the longest documents
to the shortest, so that shorter ones make up for the rounding of longer ones.

Everything is a DataFrame plan: histograms combine before any shuffle, and a
source of any size is split into many small groups when copies are dealt out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

#: Size classes per doubling of the word count.
CLASSES = 8
#: Groups that documents of one source and size class are dealt into.
GROUPS = 4096
NEWTON_STEPS = 100
SOURCE = ["no_source", "source_key"]


def token_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all tokens by them.  No target exceeds ``most`` times its
    source's size; what is cut off is shared out again among the others.
    """
    turn = (F.row_number().over(Window.orderBy(*SOURCE)) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    capped = weighted.withColumn("cap", most * F.col("source_size"))
    everyone = Window.partitionBy(F.lit(0))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    open_tokens = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = capped.withColumn("level", open_tokens / open_weight)
    # Once the level is below a source's cap, it holds for all that follow.
    reached = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everyone)["level"]
    return level.select(*SOURCE, "source_size",
                        F.least(F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap"))).alias("target"))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * size, F.lit(50.0))))


def _solved_tilt(classes: Column, target: Column, most: float) -> Column:
    """Newton's method on the dual, kept inside a shrinking bracket."""
    def step(state: Column, _: Column) -> Column:
        tilt = state["tilt"]

        def add(total: Column, c: Column) -> Column:
            tokens = c["tokens"] * _rate(tilt, c["size"], most)
            slope = F.when(_rate(tilt, c["size"], most) < most, tokens * c["size"]).otherwise(0.0)
            return F.struct((total["g"] + tokens).alias("g"), (total["h"] + slope).alias("h"))

        def move(at: Column) -> Column:
            low = F.when(at["g"] < target, tilt).otherwise(state["low"])
            high = F.when(at["g"] < target, state["high"]).otherwise(tilt)
            newton = tilt - (at["g"] - target) / at["h"]
            inside = (at["h"] > 0) & (newton > low) & (newton < high)
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"))

        zero = F.struct(F.lit(0.0).alias("g"), F.lit(0.0).alias("h"))
        # A one-element array binds the sums, so each step reads the classes once.
        return F.transform(F.array(F.aggregate(classes, zero, add)), move)[0]

    start = F.struct(F.lit(-1e5).alias("low"), F.lit(1e5).alias("high"), F.lit(0.0).alias("tilt"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]


def _dealt_copies(classes: Column, tilt: Column, target: Column, most: float) -> Column:
    """Whole copies per size class, the classes' rounding errors passed on."""
    def deal(state: Column, c: Column) -> Column:
        wanted = c["n"] * _rate(tilt, c["size"], most) + state["owed"] / c["mean"]
        copies = F.least(F.greatest(F.round(wanted), F.lit(0.0)), most * c["n"])
        row = F.struct(c["size_class"].alias("size_class"), c["n"].alias("n"), copies.cast("long").alias("copies"))
        return F.struct(((wanted - copies) * c["mean"]).alias("owed"), F.concat(state["done"], F.array(row)).alias("done"))

    none = F.array().cast("array<struct<size_class:int,n:bigint,copies:bigint>>")
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("owed"), none.alias("done")), deal)["done"]


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """One row for each row of ``docs`` with the copies that the mix takes.

    Columns: id, size (words of the text), source_size, target (tokens of its
    source), copies (0 to ``most``) and taken (copies times size).  Texts
    without words cost nothing and are taken once.  Null sources are one
    source.  The same input always gives the same plan; rows that repeat an id
    in one source may swap their copies.
    """
    text, source = F.col(text_col).cast("string"), F.col(source_col).cast("string")
    size = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), source.isNull().alias("no_source"), F.coalesce(source, F.lit("")).alias("source_key"),
                       size.alias("size"))
    rows = stage(rows, "document-sizes")
    rows = (rows.withColumn("size_class", F.when(F.col("size") > 0, F.floor(CLASSES * F.log2("size"))).otherwise(-1).cast("int"))
            .withColumn("dice", F.xxhash64("id", "size")).withColumn("part", F.pmod(F.xxhash64("dice"), F.lit(GROUPS)).cast("int")))

    parts = stage(rows.groupBy(*SOURCE, "size_class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("tokens")), "size-groups")
    classes = parts.groupBy(*SOURCE, "size_class").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
    targets = token_targets(classes.groupBy(*SOURCE).agg(F.sum("tokens").alias("source_size")), weights, share, most)
    mean = F.sum("tokens").over(Window.partitionBy(*SOURCE)) / F.sum("n").over(Window.partitionBy(*SOURCE))
    one = F.struct((-F.col("size_class")).alias("longest_first"), "size_class", "n", F.col("tokens").cast("double").alias("tokens"),
                   (F.col("tokens") / F.col("n")).alias("mean"), (F.col("tokens") / F.col("n") / F.col("source_mean")).alias("size"))
    solved = (classes.where("size_class >= 0").withColumn("source_mean", mean).groupBy(*SOURCE)
              .agg(F.array_sort(F.collect_list(one)).alias("classes"))  # a few hundred classes at most
              .join(targets, SOURCE).withColumn("tilt", _solved_tilt(F.col("classes"), F.col("target"), most))
              .select(*SOURCE, F.explode(_dealt_copies(F.col("classes"), F.col("tilt"), F.col("target"), most)).alias("x"))
              .select(*SOURCE, "x.size_class", F.col("x.n").alias("class_n"), "x.copies"))

    # Every group gets its share of the class's extra copies, by running totals.
    running = Window.partitionBy(*SOURCE, "size_class").orderBy("part")
    extra, upto = F.col("copies") % F.col("class_n"), F.sum("n").over(running)
    quotas = (parts.join(solved, [*SOURCE, "size_class"])
              .withColumn("quota", F.floor(extra * upto / F.col("class_n")) - F.floor(extra * (upto - F.col("n")) / F.col("class_n")))
              .select(*SOURCE, "size_class", "part", "quota", F.floor(F.col("copies") / F.col("class_n")).alias("each")))
    rank = F.row_number().over(Window.partitionBy(*SOURCE, "size_class", "part").orderBy("dice", "id"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("each") + (F.col("place") <= F.col("quota")).cast("long")).cast("long")
    return (rows.withColumn("place", rank).join(quotas, [*SOURCE, "size_class", "part"], "left").join(targets, SOURCE)
            .select("id", "size", F.col("source_size").cast("long").alias("source_size"), "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it.

    Rows that repeat an id are all taken as often as the first of them.
    """
    plan = mixing_plan(docs, id_col, **options).groupBy("id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"))  # no column of docs can clash inside
    taken = rows.join(plan, F.col("own_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
