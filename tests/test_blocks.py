"""Block-wise position operators equal a plain sort-and-scan, with blocks small enough to cross."""

import random

import pytest

from locusflow.operators.intervals import consecutive_gaps, islands, nearest_site


def _brute_islands(spans, gap):
    out = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1] + gap:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return sorted(tuple(x) for x in out)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("gap", [0, 10])
def test_islands_cross_blocks(spark, seed, gap):
    rng = random.Random(seed)
    spans = []
    for _ in range(rng.randint(1, 120)):
        s = rng.randint(1, 2000)
        spans.append((s, s + rng.choice([0, 0, 1, 3, 40, 300])))
    df = spark.createDataFrame([("c", s, e, 1) for s, e in spans], "chrom string, start long, end long, n long")
    got = sorted((r.start_pos, r.end_pos, r.n) for r in islands(df, ["chrom"], gap, block=50).collect())
    assert got == _brute_islands(spans, gap)


@pytest.mark.parametrize("seed", range(6))
def test_nearest_site_cross_blocks(spark, seed):
    rng = random.Random(seed)
    loci = sorted({rng.randint(1, 3000) for _ in range(rng.randint(1, 80))})
    sites = sorted({rng.randint(1, 3000) for _ in range(rng.randint(0, 30))})
    q = spark.createDataFrame([("c", p) for p in loci] + [("d", 5)], "chrom string, pos long")
    s = spark.createDataFrame([("c", p) for p in sites] + [("e", 1)], "chrom string, pos long")
    got = {(r.chrom, r.pos): (r.nearest_pos, r.distance) for r in nearest_site(q, s, block=100).collect()}
    for p in loci:
        want = min(sites, key=lambda k: (abs(p - k), k)) if sites else None
        assert got[("c", p)] == ((want, abs(p - want)) if sites else (None, None))
    assert got[("d", 5)] == (None, None)


@pytest.mark.parametrize("seed", range(4))
def test_gaps_cross_blocks(spark, seed):
    rng = random.Random(seed)
    pos = sorted({rng.randint(1, 5000) for _ in range(rng.randint(2, 100))})
    df = spark.createDataFrame([("c", p) for p in pos] + [("c", pos[0])], "chrom string, pos long")
    r = consecutive_gaps(df, block=64).collect()[0]
    gaps = [b - a for a, b in zip(pos, pos[1:])]
    assert (r.n_gaps, r.min_gap, r.max_gap) == (len(gaps), min(gaps), max(gaps))
    assert r.mean_gap == pytest.approx(sum(gaps) / len(gaps))
