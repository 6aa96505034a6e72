"""Estimates stay within their stated error; learned and cohort outputs keep their invariants."""

import os

import pytest
from pyspark.sql import functions as F

from locusflow import jobs
from locusflow.cohort import classifier
from locusflow.functions.vcf import first_sample_depth


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_within_five_percent(spark, tables):
    est = {r.chrom: r.approx_loci for r in jobs.approx_distinct_loci_by_contig_job(spark, tables).collect()}
    exact = jobs.records(spark, tables).where(F.col("pos").isNotNull()).groupBy("chrom").agg(
        F.count_distinct("pos").alias("n")
    )
    for r in exact.collect():
        assert abs(est[r.chrom] - r.n) <= 0.05 * r.n


def test_approx_quantiles_within_rank_error(spark, tables):
    got = {r.chrom: r for r in jobs.approx_depth_quantiles_by_contig_job(spark, tables).collect()}
    depths = (
        jobs.records(spark, tables).select("record_id", "chrom", first_sample_depth().alias("dp"))
        .dropDuplicates(["record_id"]).where("dp IS NOT NULL").groupBy("chrom").agg(F.sort_array(F.collect_list("dp")).alias("d"))
    )
    for r in depths.collect():
        d, n = r.d, len(r.d)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[r.chrom], name)
            lo = sum(1 for x in d if x < v)
            hi = sum(1 for x in d if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_classifier_scores_all_and_separates(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = jobs.variant_artifact_classifier_job(spark, tables).cache()
    recs = jobs.records(spark, tables).where("pos IS NOT NULL").select("record_id").distinct()
    assert scores.count() == recs.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert classifier.holdout_auc(scores, jobs.records(spark, tables), jobs.known_sites(spark, tables)) >= 0.75


def test_cohort_outputs(spark, tables):
    names = jobs.manifest(spark, tables).select(F.explode("sample_names")).distinct().count()
    scores = {r["sample_id"]: [r["pc1"], r["pc2"]] for r in jobs.genotype_pca_job(spark, tables).collect()}
    assert 0 < len(scores) <= names and any(abs(x) > 1 for x in sum(scores.values(), []))
    assert {r["sample_id"] for r in jobs.sample_clusters_job(spark, tables).collect()} == set(scores)
    imputed = jobs.genotype_imputation_job(spark, tables).collect()
    assert imputed
    for r in imputed:
        p = r["af"]
        chances = {"0/0": (1 - p) ** 2, "0/1": 2 * p * (1 - p), "1/1": p**2}
        assert r["dosage"] == 2 * p and chances[r["imputed_gt"]] >= max(chances.values()) - 1e-12
    kept = jobs.ld_pruning_job(spark, tables)
    assert kept.count() == kept.distinct().count() > 0


def test_classifier_reads_features_computed_once(spark):
    rows = [(i, "c1", i, "A", "T", 30.0 + i % 2, f"DP={i}") for i in range(1, 41)]
    records = spark.createDataFrame(rows, "record_id long, chrom string, pos long, ref string, alt string, qual double, info string")
    known = records.where("record_id % 2 = 0").selectExpr("chrom", "pos", "ref", "alt", "0.5 AS af", "'p' AS panel")
    scores = classifier.variant_artifact_scores(records, known)
    assert scores.count() == 40
    assert all("artifact_features" in path for path in scores.inputFiles()) and scores.inputFiles()
