"""Continuously maintained reports over an event log arriving as files.

Each report is a Structured Streaming aggregation whose updated rows are
upserted, batch by batch, into a Parquet table partitioned by key
bucket. Upserts replace rows by key, so replaying a micro-batch after a
failure rewrites the same rows: together with the query checkpoint this
gives each result row exactly once, across restarts. Late rows are
counted whatever their delay, so aggregation state keeps every key; use
the RocksDB state store provider for large key sets.
"""
