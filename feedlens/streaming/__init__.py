"""Structured Streaming jobs over arriving exports and event feeds.

* :mod:`feedlens.streaming.jobs` - cleaning posts as exports arrive, and
  keeping per-key latest values and running counts up to date.
* :mod:`feedlens.streaming.upsert` - the keyed upsert into stored Parquet
  tables that the ``foreachBatch`` sinks use.
"""
