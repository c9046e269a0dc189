"""Batch jobs that read input paths with explicit schemas and write tables.

A ``lexicon`` or ``catalog`` path points to a Parquet table or a dictionary store. Reruns do not
duplicate rows, and an interrupted job leaves the previous output intact.
"""
