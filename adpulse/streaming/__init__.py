"""Structured Streaming jobs that keep reports, profiles and persons current.

Every stream checkpoints its source offsets (and any aggregation state) in a
checkpoint folder, and writes results as versioned tables: micro-batch ``n``
always writes version ``n`` from version ``n - 1``, so a batch replayed after
a failure rewrites the same version and nothing is counted twice.
"""
