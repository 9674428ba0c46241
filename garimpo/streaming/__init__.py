"""Streaming jobs for feeds that land as Parquet files.

Each job processes the files added since its last run, persists its results under ``out_dir``, and
returns them. Rerun it with the same ``out_dir`` to resume where it stopped.

Rows can arrive arbitrarily late and must not be dropped, so the jobs do not use watermarks. State
is kept on disk, in the RocksDB state store or in stored tables.
"""
