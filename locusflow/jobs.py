"""Ready-to-run jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, where the folder holds the tables as
``<tables_dir>/<table>.parquet`` (``call_records``, ``vcf_lines``,
``vcf_files``, ``stored_snps``, ``known_sites``, ``contig_catalog``,
``dictionary_lines``, ``cohort_records``, ``cohort_files``), and returns its result as a DataFrame.  Jobs that
store a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return the stored table read back.

The parameters used here (coverage 40, dictionary ``release_v2``, ...) are
the defaults of the service; the functions they call take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.cohort import classifier, cohorts, decay, multisample, pairs, structure
from locusflow.operators import approx, contigs, intervals, loci, panel, samples
from locusflow.operators import manifest as manifest_ops
from locusflow.operators import records as record_ops
from locusflow.plans import export, extract, rename, report, withdraw
from locusflow.functions.vcf import first_sample_depth
from locusflow.session import job_dir
from locusflow.sources import dictionary, storage, vcf_text
from locusflow.sources.records import (
    read_call_records,
    read_contig_catalog,
    read_known_sites,
    read_manifest,
)

COVERAGE = 40
DICTIONARY = "release_v2"


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_call_records(spark, table(tables_dir, "call_records"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_manifest(spark, table(tables_dir, "vcf_files"))


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.parquet_scan(spark, table(tables_dir, "stored_snps"))


def known_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_known_sites(spark, table(tables_dir, "known_sites"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_contig_catalog(spark, table(tables_dir, "contig_catalog"))


def vcf_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table(tables_dir, "vcf_lines")).select("file_path", "line_no", "line")


def dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table(tables_dir, "dictionary_lines")).select("dict_name", "line_no", "line")


def names(spark: SparkSession, tables_dir: str, dict_name: str = DICTIONARY) -> DataFrame:
    """The validated ``chrom, custom_name`` entries of one dictionary."""
    return dictionary.load_dictionary(spark, dictionary_lines(spark, tables_dir), dict_name)


def first_calls_at(spark: SparkSession, tables_dir: str, coverage: int = COVERAGE) -> DataFrame:
    """Rows an extraction at ``coverage`` keeps (null-depth first calls dropped)."""
    return loci.extract_first_calls(records(spark, tables_dir), coverage, "format", "drop")


# --- pipelines -------------------------------------------------------------


def extract_snps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "extract_snps")
    path = extract.extract_snps(
        spark, table(tables_dir, "call_records"), COVERAGE, on_null="drop", out_dir=out
    )
    return storage.parquet_scan(spark, path)


def extract_snps_info_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "extract_snps_info_depth")
    path = extract.extract_snps(
        spark, table(tables_dir, "call_records"), COVERAGE, depth_source="info", on_null="drop", out_dir=out
    )
    return storage.parquet_scan(spark, path)


def extract_snps_from_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "extract_snps_from_text")
    path = extract.extract_snps_from_text(
        spark,
        vcf_lines(spark, tables_dir),
        table(tables_dir, "vcf_lines"),
        COVERAGE,
        on_null="drop",
        out_dir=out,
        quarantine_path=f"{out}/quarantine.parquet",
    )
    return storage.parquet_scan(spark, path)


def extract_snps_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works in a folder that stays the same for a table, so that a rerun goes on where the last one stopped."""
    source = table(tables_dir, "call_records")
    out = job_dir(spark, "extract_snps_restart", extract.run_key(source))
    path = extract.extract_snps_restartable(spark, source, COVERAGE, f"{out}/stage", out_dir=out, on_null="drop")
    return storage.parquet_scan(spark, path)


def merge_new_calls_into_stored_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges into a copy's place below the shared folder; the given table stays as it is."""
    out = job_dir(spark, "merge_new_calls_into_stored")
    path = extract.merge_new_calls_into_stored(
        spark, table(tables_dir, "stored_snps"), records(spark, tables_dir), 30, f"{out}/stored_snps.parquet"
    )
    return storage.parquet_scan(spark, path)


def extract_snps_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.extract_per_file(records(spark, tables_dir), COVERAGE, "drop")


def change_contig_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "change_contig_names")
    _, summary = rename.change_contig_names(
        spark, table(tables_dir, "stored_snps"), names(spark, tables_dir), out_dir=out
    )
    return summary


def variant_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.variant_report(records(spark, tables_dir), names(spark, tables_dir), COVERAGE)


def variant_report_from_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.variant_report_from_text(vcf_lines(spark, tables_dir), names(spark, tables_dir), COVERAGE)


def summary_per_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rename.summary_per_dictionary(stored(spark, tables_dir), dictionary_lines(spark, tables_dir))


# --- VCF text, dictionaries ------------------------------------------------


def vcf_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "vcf_scan")
    path, _ = vcf_text.scan_to_tables(vcf_lines(spark, tables_dir), f"{out}/records.parquet", f"{out}/quarantine.parquet")
    return spark.read.parquet(path)


def vcf_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vcf_text.vcf_header(vcf_lines(spark, tables_dir))


def malformed_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vcf_text.malformed_lines(vcf_lines(spark, tables_dir))


def dictionary_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary.dictionary_scan(dictionary_lines(spark, tables_dir))


def dictionary_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary.dictionary_violations(dictionary.dictionary_scan(dictionary_lines(spark, tables_dir)))


# --- stored-table and locus operators ------------------------------------------


def dedup_first_locus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir).select("record_id", "file_path", "line_no", "chrom", "pos")
    return loci.dedup_first_locus(recs)


def filter_min_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from locusflow.functions.vcf import first_sample_depth

    recs = records(spark, tables_dir).select("record_id", "chrom", "pos", first_sample_depth().alias("dp"))
    return loci.filter_min_depth(recs, COVERAGE, on_null="drop").dropDuplicates(["record_id"])


def filter_mapped_contigs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.filter_mapped_contigs(stored(spark, tables_dir), names(spark, tables_dir))


def rename_contigs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.rename_contigs(stored(spark, tables_dir), names(spark, tables_dir))


def count_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.count_by_contig(stored(spark, tables_dir))


def mean_position_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.mean_position_by_contig(stored(spark, tables_dir))


def positions_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.positions_by_contig(stored(spark, tables_dir))


def contig_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.contig_summary(stored(spark, tables_dir))


def stored_duplicate_loci_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.stored_duplicate_loci(stored(spark, tables_dir))


def coverage_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.coverage_sweep(records(spark, tables_dir))


def duplicate_loci_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.duplicate_loci_report(records(spark, tables_dir))


def conflicting_allele_loci_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.conflicting_allele_loci(records(spark, tables_dir))


def top_depth_loci_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loci.top_depth_loci(records(spark, tables_dir), 10)


def unmapped_contig_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = dictionary.select_dictionary(
        dictionary.parse_dictionary_lines(dictionary_lines(spark, tables_dir)), DICTIONARY
    )
    return contigs.unmapped_contig_report(records(spark, tables_dir), entries)


def snp_density_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.snp_density_bins(first_calls_at(spark, tables_dir))


def snps_per_megabase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.snps_per_megabase(first_calls_at(spark, tables_dir), catalog(spark, tables_dir))


# --- per-record operators ------------------------------------------------------


def vcf_info_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.vcf_info_fields(records(spark, tables_dir))


def vcf_sample_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.vcf_sample_fields(records(spark, tables_dir), manifest(spark, tables_dir))


def contig_validation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "contig_validation_quarantine")
    record_ops.split_clean_and_quarantined(
        records(spark, tables_dir), catalog(spark, tables_dir), f"{out}/clean.parquet", f"{out}/quarantine.parquet"
    )
    return spark.read.parquet(f"{out}/quarantine.parquet").select("record_id", "chrom", "pos", "problem")


def file_ingest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_ops.file_ingest_summary(records(spark, tables_dir), manifest(spark, tables_dir))


def repeated_registrations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_ops.repeated_registrations(manifest(spark, tables_dir))


def late_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_ops.late_file_report(manifest(spark, tables_dir))


def depth_source_discordance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.depth_source_discordance(records(spark, tables_dir), COVERAGE)


def variant_class_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.variant_class_counts(records(spark, tables_dir))


def split_multiallelic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.split_multiallelic(records(spark, tables_dir))


def filter_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.filter_status_counts(records(spark, tables_dir), catalog(spark, tables_dir))


def pass_quality_snps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.pass_quality_snps(records(spark, tables_dir), 30.0)


def depth_histogram_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.depth_histogram_by_contig(records(spark, tables_dir), 10)


def indel_length_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.indel_length_distribution(records(spark, tables_dir))


def region_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_ops.region_query(records(spark, tables_dir), "px1ch03", 1_000_000, 2_000_000)


# --- samples and cohort --------------------------------------------------------------


def genotype_counts_by_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.genotype_counts_by_sample(records(spark, tables_dir), manifest(spark, tables_dir))


def transition_transversion_by_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.transition_transversion_by_sample(records(spark, tables_dir), manifest(spark, tables_dir))


def sample_depth_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.sample_depth_stats(records(spark, tables_dir), manifest(spark, tables_dir))


def allele_balance_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.allele_balance_outliers(records(spark, tables_dir), manifest(spark, tables_dir))


def site_allele_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.site_allele_counts(records(spark, tables_dir))


def cohort_site_carriers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samples.cohort_site_carriers(records(spark, tables_dir), manifest(spark, tables_dir))


# --- panel, intervals, approximations ------------------------------------------------


def known_site_annotation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.known_site_annotation(records(spark, tables_dir), known_sites(spark, tables_dir))


def novel_snps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.novel_loci(first_calls_at(spark, tables_dir), known_sites(spark, tables_dir))


def known_site_concordance_by_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.known_site_concordance_by_sample(
        records(spark, tables_dir), manifest(spark, tables_dir), known_sites(spark, tables_dir)
    )


def nearest_known_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.nearest_site(first_calls_at(spark, tables_dir), known_sites(spark, tables_dir))


def inter_snp_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.consecutive_gaps(first_calls_at(spark, tables_dir))


def merged_variant_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.merged_variant_intervals(records(spark, tables_dir))


def snp_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.snp_clusters(records(spark, tables_dir), 10, 3)


def approx_distinct_loci_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_loci_by_contig(records(spark, tables_dir))


def approx_depth_quantiles_by_contig_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_depth_quantiles_by_contig(records(spark, tables_dir))


def sample_relatedness_ibs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.sample_relatedness_ibs(records(spark, tables_dir), manifest(spark, tables_dir))


def duplicate_sample_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.duplicate_sample_pairs(records(spark, tables_dir), manifest(spark, tables_dir))


def variant_artifact_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classifier.variant_artifact_scores(records(spark, tables_dir), known_sites(spark, tables_dir))


def genotype_pca_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.genotype_pca(records(spark, tables_dir), manifest(spark, tables_dir))


def sample_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.sample_clusters(records(spark, tables_dir), manifest(spark, tables_dir))


def genotype_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.genotype_imputation(records(spark, tables_dir), manifest(spark, tables_dir))


def ld_pruning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.ld_pruning(records(spark, tables_dir), manifest(spark, tables_dir))


def contig_spelling_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contigs.contig_spelling_report(records(spark, tables_dir), catalog(spark, tables_dir))


def stored_table_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a fresh extraction at the stored table's depth of 30 would change in it."""
    calls = records(spark, tables_dir).where(F.col("pos").isNotNull())
    return loci.variant_table_diff(stored(spark, tables_dir), loci.extract_first_calls(calls, 30, on_null="drop"))


def export_vcf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored variant table as numbered lines of the VCF text written from it."""
    path = export.export_vcf(stored(spark, tables_dir), catalog(spark, tables_dir), f"{job_dir(spark, 'export_vcf')}/stored_snps.vcf")
    return export.read_exported(spark, path)


def cohort(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Multi-sample records and the sample names of each cohort."""
    return tuple(spark.read.parquet(table(tables_dir, name)) for name in ("cohort_records", "cohort_files"))


def cohort_variant_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multisample.variant_quality(*cohort(spark, tables_dir), "reference")


def runs_of_homozygosity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multisample.homozygous_runs(*cohort(spark, tables_dir), 10)


def sample_pca_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multisample.project_samples(*cohort(spark, tables_dir), "reference", 2)


def cohort_differentiation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.differentiation(cohort(spark, tables_dir)[0])


def merge_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the merged table, with the cohort and name of each sample beside it."""
    calls, names = cohort(spark, tables_dir)
    out = job_dir(spark, "merge_cohorts")
    cohorts.merged_samples(names).write.parquet(f"{out}/samples.parquet")
    cohorts.merge_cohorts(calls, names).write.parquet(f"{out}/variants.parquet")
    return spark.read.parquet(f"{out}/variants.parquet")


def withdraw_caller_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraws the files of one caller version from an extraction of all files."""
    calls = records(spark, tables_dir).where(F.col("pos").isNotNull())
    path = storage.publish(
        spark, loci.extract_first_calls(calls, COVERAGE, on_null="drop"), f"{job_dir(spark, 'withdraw_caller_files')}/snps.parquet"
    )
    faulty = manifest(spark, tables_dir).where(F.col("caller") == "callerY 1.0")
    return withdraw.withdraw_files(spark, path, calls, faulty, COVERAGE)


def ld_decay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decay.ld_decay(cohort(spark, tables_dir)[0])
