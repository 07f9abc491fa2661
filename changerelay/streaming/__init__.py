"""Structured Streaming versions of the recurring jobs.

Each job reads its input table as a file stream, processes every micro-batch
with ``foreachBatch`` (or, for the controller, ``applyInPandasWithState``), and
writes its outputs as partitions keyed by the micro-batch id.  A micro-batch
that is replayed after a failure rewrites exactly its own partitions, so a
restart neither repeats nor loses output.
"""
