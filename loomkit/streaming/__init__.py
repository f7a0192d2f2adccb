"""Structured Streaming versions of the jobs.

Sources are folders into which new Parquet files arrive (the same columns as
the batch tables); Spark's file source processes them in arrival order and
records in its checkpoint which files each micro-batch took. Sinks are
exactly-once: the file sink keeps its own commit log, and the totals store
skips a micro-batch id that it has already committed, so a restart after a
crash replays the unfinished batch without double counting.
"""
