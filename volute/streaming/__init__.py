"""Streaming jobs that update tables incrementally.

Each ``*_writer`` takes streaming DataFrames from any source and an output directory, and returns a writer that can be
started with any trigger. Results are committed under the batch number, so retrying a batch after a restart is
idempotent. No job uses a watermark, because late readings must never be dropped.

``backfill`` runs the same writers over historical data.
"""
