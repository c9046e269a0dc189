"""Streaming jobs that incrementally update tables from a landing directory of Parquet files.

Each job resumes from its ``checkpoint`` directory with exactly-once semantics; a checkpoint must stay
paired with its output tables. A job returns after processing all available data, or runs until
stopped if ``follow`` is set. ``files_per_portion`` limits the number of files per micro-batch.
"""
