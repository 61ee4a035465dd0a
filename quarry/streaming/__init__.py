"""Incremental jobs on Structured Streaming: landed tables read as streams, upserted tables.

Every job checkpoints its progress under the shared checkpoint folder; a
restart resumes from the last committed micro-batch.  Upserts are keyed by the
micro-batch id, so a batch replayed after a failure rewrites the same version
instead of being applied twice.
"""
