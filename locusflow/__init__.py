"""locusflow: Spark jobs over tables of genomic variant calls.

The package turns VCF text or already-split call records into variant tables,
keeps the first call at each locus, filters by read depth, renames contigs from
rename dictionaries and reports per-contig statistics.  Everything is expressed
with DataFrame operations so that Catalyst plans it and executors run it in the
JVM; Python only composes the plans.

Sub-packages:

* ``functions``  - column expressions for VCF fields (depth, INFO keys, genotypes).
* ``sources``    - readers and writers: call records, VCF text, dictionaries, Parquet.
* ``operators``  - table operators (dedup, filters, joins, aggregates, intervals).
* ``plans``      - the end-to-end jobs (extraction, renaming, reports).
* ``streaming``  - Structured Streaming versions of ingestion and extraction.
* ``cohort``     - multi-sample analyses (relatedness, PCA, clustering, ...).
"""

__version__ = "0.1.0"
