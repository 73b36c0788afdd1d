"""Structured Streaming versions of the scoring and preparation jobs.

Every job reads files as they land in a folder, applies fitted batch
stages unchanged, and appends to file sinks whose commit log (together
with the query checkpoint) makes output exactly-once: a job stopped at
any point and started again with the same checkpoint neither loses nor
repeats rows.  Records that may be delivered twice are de-duplicated by
key in checkpointed state.
"""
