"""Structured Streaming jobs that keep a Parquet table up to date.

Each job takes a stream and an output directory, processes the available data, and returns its
table. The checkpoint is stored in the same directory, so a rerun resumes where the previous run
finished or was interrupted. No job uses a watermark, because records can arrive years late and
must still be included.
"""
