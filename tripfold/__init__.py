"""tripfold: turn wide airline booking rows into trips with Spark.

The package is organised by role:

* ``tripfold.layout`` / ``tripfold.profiles`` - column layouts of the sources and
  the rule sets (profiles) that decide how legs are cleaned and split.
* ``tripfold.functions`` - column expressions (flight and departure cleaning).
* ``tripfold.operators`` - DataFrame -> DataFrame building blocks (unpivot,
  dedupe, trip segmentation, pivot, connection split, graph closure).
* ``tripfold.sources`` - table, Parquet, CSV-folder and Excel-folder I/O.
* ``tripfold.plans`` - end-to-end trip jobs and the reports built on them.
* ``tripfold.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
