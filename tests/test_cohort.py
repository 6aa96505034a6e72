"""Cohort analyses against plain versions on small matrices; all genotypes are made up for these tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from locusflow import jobs
from locusflow.cohort import cohorts, components, pairs, structure
from locusflow.cohort.components import TILE, principal_components, row_components


def cells_of(spark, x):
    rows = [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    return spark.createDataFrame(rows, "sample int, variant int, x double")


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 60)) * 2 + rng.normal(size=(40, 60))
    x[rng.random(x.shape) < 0.1] = 0
    axes, scores = principal_components(cells_of(spark, x), 3)
    u, s, vt = np.linalg.svd(x)
    want = u[:, :3] * s[:3]
    signs = np.sign(want[np.abs(want).argmax(0), range(3)])
    got = np.array([r["v"] for r in scores.orderBy("sample").collect()])
    assert np.allclose(got, want * signs, atol=1e-6)
    assert np.allclose(np.array([r["v"] for r in axes.orderBy("variant").collect()]), vt[:3].T * signs, atol=1e-6)


def test_components_of_few_directions(spark):
    _, scores = principal_components(cells_of(spark, np.outer([1, 2, -4], [1, 1])), 2)
    got = {r["sample"]: r["v"] for r in scores.collect()}
    assert np.allclose([got[i] for i in range(3)], [[-(2**0.5), 0], [-2 * 2**0.5, 0], [4 * 2**0.5, 0]])


def test_components_of_samples_in_several_tiles(spark):
    x = np.random.default_rng(3).normal(size=(6, 9))
    numbers = [0, 1, TILE - 1, TILE, TILE + 5, 3 * TILE]
    rows = [(j, [(n, float(x[i, j])) for i, n in enumerate(numbers)]) for j in range(9)]
    axes, scores = row_components(spark.createDataFrame(rows, "variant int, cells array<struct<sample: int, x: double>>"), 2)
    u, s, vt = np.linalg.svd(x)
    want = u[:, :2] * s[:2]
    signs = np.sign(want[np.abs(want).argmax(0), range(2)])
    got = {r["sample"]: r["v"] for r in scores.where(F.col("sample").isin(numbers)).collect()}
    assert np.allclose([got[n] for n in numbers], want * signs, atol=1e-6)
    assert np.allclose([r["v"] for r in axes.orderBy("variant").collect()], vt[:2].T * signs, atol=1e-6)


def test_components_of_close_eigenvalues_take_few_steps(spark, monkeypatch):
    x, steps, moved = np.random.default_rng(7).normal(size=(200, 300)), [], components._moved
    monkeypatch.setattr(components, "_moved", lambda *args: steps.append(1) or moved(*args))
    _, scores = principal_components(cells_of(spark, x), 2)
    u, s, _ = np.linalg.svd(x)
    got = np.array([r["v"] for r in scores.orderBy("sample").collect()])
    assert np.allclose(np.abs(got), np.abs(u[:, :2] * s[:2]), atol=1e-4)
    assert len(steps) < 25


def genotypes_of(spark, g, positions):
    rows = [(f"s{i:02d}", "c1", int(p), int(g[i, j])) for j, p in enumerate(positions) for i in range(len(g)) if g[i, j] >= 0]
    return spark.createDataFrame(rows, "sample_id string, chrom string, pos long, g int")


def test_linked_loci_whatever_the_groups(spark):
    rng = np.random.default_rng(1)
    g = rng.integers(-1, 3, (12, 30))
    positions = np.sort(rng.choice(3_000_000, 30, replace=False))
    genotypes = genotypes_of(spark, g, positions)
    loci = structure.numbered_loci(genotypes, block=500_000)
    assert [r["rank"] for r in loci.orderBy("pos").collect()] == list(range(30))
    want = set()
    for a in range(30):
        for b in range(a + 1, min(a + 6, 30)):
            both = (g[:, a] >= 0) & (g[:, b] >= 0)
            if both.any() and g[both, a].std() and g[both, b].std() and np.corrcoef(g[both, a], g[both, b])[0, 1] ** 2 > 0.2:
                want.add((a, b))
    assert want
    ranked = genotypes.join(loci, ["chrom", "pos"])
    for group in (4, 7, 256):
        links = structure.linked_loci(ranked, 6, 0.2, group)
        assert {(r["a"], r["b"]) for r in links.collect()} == want
    kept = {r["rank"] for r in structure.unlinked_subset(loci, links).collect()}
    assert not any(a in kept and b in kept for a, b in want)
    assert all(any({x, k} in map(set, want) for k in kept) for x in set(range(30)) - kept)


def test_pair_sums_whatever_the_tiles(spark):
    g = np.random.default_rng(2).integers(-1, 3, (9, 25))
    genotypes = genotypes_of(spark, g, range(25))
    want = {}
    for a in range(9):
        for b in range(a + 1, 9):
            both = (g[a] >= 0) & (g[b] >= 0)
            if both.any():
                want[f"s{a:02d}", f"s{b:02d}"] = (both.sum(), np.abs(g[a] - g[b])[both].sum())
    for tile_samples, tile_cells in ((2, 10), (4, 1000), (1024, 1_000_000)):
        got = pairs.pair_sums(genotypes, tile_samples, tile_cells).collect()
        assert len(got) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_pair_sums_of_loci_with_few_and_many_calls(spark):
    rng = np.random.default_rng(4)
    g = np.where(rng.random((70, 40)) < np.linspace(0.02, 0.9, 40), rng.integers(0, 3, (70, 40)), -1)
    want = {}
    for a in range(70):
        for b in range(a + 1, 70):
            both = (g[a] >= 0) & (g[b] >= 0)
            n, dist = both.sum(), np.abs(g[a] - g[b])[both].sum()
            if n >= 8 and (n - dist / 2) / n >= 0.6:
                want[f"s{a:02d}", f"s{b:02d}"] = (n, dist)
    got = pairs.pair_sums(genotypes_of(spark, g, range(40)), min_shared=8, min_ibs=0.6).collect()
    assert want and len(got) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_groups_of_loci_are_dealt_to_a_fixed_number_of_tasks(spark):
    genotypes = spark.createDataFrame([("s", "c", 0, 1)], "sample_id string, chrom string, rank long, g int")
    assert "REPARTITION_BY_NUM" in structure.linked_loci(genotypes, 6, 0.2)._jdf.queryExecution().toString()


def test_projection_equals_numpy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    records, names = jobs.cohort(spark, tables)
    matrices = {}
    for r in records.orderBy(F.desc("record_id")).collect():
        place = r["format"].split(":").index("GT")
        parts = [s.split(":")[place].replace("|", "/").split("/") for s in r["samples"]]
        g = [np.nan if "." in p else sum(x != "0" for x in p) for p in parts]
        matrices.setdefault(r["cohort"], {})[r["chrom"], r["pos"], r["ref"], r["alt"]] = g
    known = matrices.pop("reference")
    x = np.array(list(known.values()), float).T
    mean = np.nanmean(x, 0)
    u, s, vt = np.linalg.svd(np.nan_to_num(x - mean))
    scores = u[:, :2] * s[:2]
    axes = dict(zip(known, vt[:2].T * np.sign(scores[np.abs(scores).argmax(0), range(2)])))
    means = dict(zip(known, mean))
    want = {}
    for cohort, variants in matrices.items():
        total = sum(np.outer(np.nan_to_num(np.array(g, float) - means[v]), axes[v]) for v, g in variants.items() if v in axes)
        want |= {(cohort, i): row for i, row in enumerate(total)}
    got = {(r["cohort"], r["sample_idx"]): (r["pc1"], r["pc2"]) for r in jobs.sample_pca_projection_job(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], atol=1e-6) for k in want)


def test_merged_samples_are_placed_by_cohort_and_absent_ones_stay_unknown(spark):
    names = spark.createDataFrame([("b", ["x", "y"]), ("a", ["x"]), ("c", [])], "cohort string, sample_names array<string>")
    rows = [(2, "b", 5, "DP:GT", ["7:1|0"]), (1, "b", 5, "GT", ["0/0", "1/1"]), (3, "a", 6, "DP:GT", ["7:1|0", "unnamed"])]
    records = spark.createDataFrame(rows, "record_id long, cohort string, pos long, format string, samples array<string>")
    merged = cohorts.merge_cohorts(records.selectExpr("*", "'1' AS chrom", "'A' AS ref", "'T' AS alt"), names)
    assert {r["pos"]: r["samples"] for r in merged.collect()} == {5: ["./.:.", "0/0:.", "1/1:."], 6: ["1|0:7", "./.:.", "./.:."]}
    assert sorted(map(tuple, cohorts.merged_samples(names).collect())) == [(0, "a", "x"), (1, "b", "x"), (2, "b", "y")]
