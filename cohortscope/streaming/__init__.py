"""Structured Streaming jobs: loading uploads as they land and keeping the
coverage summary current.

Each stream reads a landing folder of Parquet files, checkpoints its
progress, and writes every micro-batch into a folder named by its batch id.
A batch that is replayed after a failure overwrites its own folder, so the
output holds each result exactly once.
"""
