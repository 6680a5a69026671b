"""Structured Streaming versions of the jobs.

No job uses a watermark, so late data is never dropped and results are independent of batch size
and arrival order. Every job resumes from its checkpoint, and batch processing is idempotent.

Functions that take a session and a folder replay that folder's tables through a job in a
trial warehouse, and return the job's output table.
"""
