"""Structured Streaming jobs that process incoming Parquet files.

Each job stores its checkpoint and outputs in one directory and resumes from there. Results do not depend on
micro-batch boundaries. Only the delay windows job, which evicts state by watermark, needs its files to arrive
roughly in order.
"""
