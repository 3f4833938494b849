"""Structured Streaming versions of the daily revenue, experiment monitor and
cleaning jobs.

Each job reads Parquet files from a folder as they arrive, keeps its state
and progress in a checkpoint folder, and writes to a table folder.  Every
sink is idempotent per micro-batch, so a restart after a stop (or a replayed
batch after an executor loss) neither loses nor double-counts rows.
"""
