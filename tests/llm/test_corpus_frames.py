"""Corpus operators on tables with unusual columns, and where executors lack the package."""

import os
import subprocess
import sys
from pathlib import Path

import tripfold
from tables import spark_bag
from tripfold.llm.decontaminate import without_benchmark
from tripfold.llm.mixing import mixed
from tripfold.llm.order_minhash import drop_near_duplicates
from tripfold.llm.suffix_dedup import without_repeats
from tripfold.llm.toxicity import without_toxic

NAMES = ["_id", "_key", "_copy", "_copies", "_no_text", "id", "row", "key", "copies", "text_key"]


def test_no_column_is_lost_or_clashes(spark):
    # Made-up documents for the test.
    texts = [f"Document number {i} speaks of {w} and of nothing else at all." for i, w in enumerate("apples pears plums".split())]
    docs = spark.createDataFrame([(i, text, "web", *(f"{name} of {i}" for name in NAMES)) for i, text in enumerate(texts)],
                                 ", ".join(["doc_id long", "text string", "source string", *(f"{name} string" for name in NAMES)]))
    labels = spark.createDataFrame([(i, 0) for i in range(3)], "doc_id long, toxic int")
    items = spark.createDataFrame([("q", "words that no document holds")], "item_id string, text string")
    for same in (drop_near_duplicates(docs), without_repeats(docs), without_toxic(docs, labels), without_benchmark(docs, items)):
        assert same.columns == docs.columns and spark_bag(same) == spark_bag(docs)
    mix = mixed(docs)
    assert mix.columns == docs.columns and set(spark_bag(mix)) <= set(spark_bag(docs)) and mix.count() > 0


SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])  # known to the driver only
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(dir=sys.argv[2])).getOrCreate())
from tripfold.llm.decontaminate import contamination
from tripfold.llm.prefix_trie import prefix_trie
from tripfold.llm.rotated_codes import nearest
from tripfold.llm.word_runs import periodic_runs
docs = spark.createDataFrame([(1, "one two three " * 20)], "doc_id long, text string")
items = spark.createDataFrame([("q", "one two three one")], "item_id string, text string")
vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>")
turns = spark.createDataFrame([(1, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
print("rows", contamination(docs, items).first().n_hit, periodic_runs(docs).count(), nearest(vectors, vectors).count(), prefix_trie(turns).count())
"""


def test_executors_do_not_need_the_package(tmp_path):
    root = str(Path(tripfold.__file__).resolve().parent.parent)
    known = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, str(tmp_path)], cwd=tmp_path, env=known, capture_output=True, text=True, timeout=600)
    assert "rows 58 1 2 2" in done.stdout, done.stderr[-2000:]
