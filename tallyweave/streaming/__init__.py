"""Structured Streaming jobs that incrementally update tables as files land in the raw directory.

The jobs use no watermarks, because a ledger must never drop late data. Each produces the same final
result as the corresponding batch job, regardless of file arrival order or micro-batch boundaries.
"""
