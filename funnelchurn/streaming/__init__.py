"""Structured Streaming jobs.

Each job keeps its keyed state in Spark's state store (checkpointed with the query), and its
``foreachBatch`` sink writes every micro-batch's output to a folder named by batch id and attempt.
A replayed batch after a failure writes a new attempt; readers take one committed attempt per
batch, so a restart neither drops nor repeats rows.
"""
