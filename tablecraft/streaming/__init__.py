"""Structured Streaming jobs over a partitioned message log.

Every job keeps its progress in a checkpoint folder, so a restart resumes after the last committed micro-batch.
Sinks are either Spark's file sink (exactly once through its own commit log) or ``foreachBatch`` writers that
overwrite the folder of their batch id, so replaying a batch replaces its earlier output instead of adding to it.
"""
