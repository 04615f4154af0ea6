"""Structured Streaming jobs that keep stored tables up to date.

These jobs set no watermark because reviews and changes can arrive months late and must still be processed. They keep
one small state row per key, so run them with the RocksDB state store, as the CLI does.
"""
