"""Structured Streaming jobs that incrementally update tables from quotes and provider responses.

Providers send duplicates and data that is years late, yet every job produces exact results: its
final table does not depend on arrival order, batch boundaries or restarts. That rules out
watermarks, so state is kept on disk in RocksDB, and each micro-batch writes only changed rows.
"""
