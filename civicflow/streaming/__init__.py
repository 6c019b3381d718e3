"""Structured Streaming versions of the continuous jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint, and writes each micro-batch idempotently (a replayed batch
overwrites its own output), so a restart neither loses nor repeats work.
"""
