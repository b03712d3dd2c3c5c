"""Structured Streaming jobs over delivered report files.

Files land in a folder as line tables (Parquet with ``file_path``, ``line_no``, ``line``,
``delivered_at``; each landing file holds complete delivered files) or as the raw CSV files
themselves. The file source reads them in arrival order; every micro-batch is parsed with the
same header-binding logic as the batch jobs, inside ``foreachBatch``, and written so that a
replayed micro-batch leaves the same result as a single run.
"""
