"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, so late corrections, orders and payments are always processed.
"""
