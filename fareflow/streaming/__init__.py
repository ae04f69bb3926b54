"""Structured Streaming jobs over the landing zone, job messages and requests.

Each job reads its source with an explicit schema, keeps its progress in a
checkpoint folder and writes through an idempotent sink, so a stop and
restart from the checkpoint neither loses nor repeats rows.  Where the
result must count rows however late they arrive, no watermark drops them:
either the streaming state keeps every key, or each micro-batch writes a
partial result under its batch id (replaced if the batch is replayed) and
the final answer is read from those partial results.
"""
