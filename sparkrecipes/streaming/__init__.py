"""Structured Streaming versions of the incremental jobs.

Every stream writes through `foreachBatch` into a result table of
batch-numbered delta partitions. A micro-batch that is replayed after a
restart carries the same batch id and the same input, and overwrites only
its own partition, so nothing is lost or counted twice. Results are read
by merging the deltas: counts add up, HLL sketches union, session
intervals merge -- all exact whatever the arrival order, so late rows need
no watermark and are never dropped.
"""
