"""Structured Streaming jobs: incremental upserts, delivery counts, landing ingestion, watermarked averages.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` steps that are idempotent per
batch, so a batch replayed after a stop or an executor loss leaves the same
tables.
"""
