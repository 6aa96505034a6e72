"""Readers and writers: call records, VCF text, rename dictionaries, Parquet tables."""
