"""Structured Streaming jobs over the arrival log and the hourly facts.

Sources are file streams over the table folders, so new files landed by the
loader are picked up in arrival order. Sinks are either Spark's exactly-once
file sink or ``foreachBatch`` writes into append-only change logs whose readers
reduce idempotently (latest per key, distinct rows), so a batch replayed after a
restart never changes the result. Checkpoints live under the cluster's
checkpoint folder.
"""
