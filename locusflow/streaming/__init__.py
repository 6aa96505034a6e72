"""Structured Streaming jobs over call files as they arrive.

Sources are folders into which whole call files land (Parquet files of call
records, or of numbered VCF lines).  The file manifest is a static table;
a stream-static join attaches each file's ``received_at`` and ``called_at``,
and files without a manifest row are never processed.

Every job writes through ``foreachBatch`` into folders named after the batch
id (``.../batch=<id>``) with overwrite, so a batch that is replayed after a
failure replaces its own output instead of adding to it: output is exactly
once together with the query checkpoint.
"""
