"""Structured Streaming and incremental versions of the batch jobs.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any moment and restarted any number of times without losing or repeating
rows; run with ``availableNow`` it processes what has landed and stops.
"""
