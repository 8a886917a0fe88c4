"""Structured Streaming versions of the ingest jobs.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder and returns the running query; each ``*_output`` function
reads the current result back. Outputs and state live in folders, so a query
restarted from its checkpoint neither loses nor repeats rows: file sinks are
exactly-once, appended rows overwrite the folder of their batch id, which a restart
re-runs with the same input, and tables that change are kept as :mod:`.kept` describes.
"""
