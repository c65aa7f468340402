"""Structured Streaming jobs that incrementally update tables from file-based feeds.

Each ``update_*`` function processes the files added to an input directory since its last run and
returns the stored table; the directory must contain at least one file. The ``stream_*`` jobs in ``replay``
run a recorded table through the same functions.

Late data is never dropped, so state cannot be evicted with a watermark. State is stored in RocksDB,
where each micro-batch looks up only its own keys. Static tables joined to a stream, such as players, are
first filtered to the micro-batch's keys, and are best partitioned by season.
"""
