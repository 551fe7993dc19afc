"""Structured Streaming jobs that update tables incrementally, handling late and duplicate rows.

None of the jobs use watermarks, because late data must never be dropped.
"""
