"""Structured Streaming versions of the jobs.

Stateless jobs (leg cleaning, row-scope trips) are the batch functions applied
to a streaming DataFrame and written by the exactly-once file sink.  Jobs that
revise earlier output (running route counts, agency trips with late rows) use
``foreachBatch`` into a batch-keyed store: each micro-batch writes its own
partition (``_batch=<id>``), overwritten if the batch is replayed after a
restart, and readers take the latest version per key.
"""
