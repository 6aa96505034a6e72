"""Extraction, renaming and dictionary rules on small hand-made inputs.

All variant rows and dictionary lines below are made up for these tests.
"""

import gzip
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from locusflow.operators import records as record_ops
from locusflow.operators.loci import extract_first_calls
from locusflow.plans import extract, rename, report, withdraw
from locusflow.sources import dictionary, storage
from locusflow.sources.records import CALL_RECORD_SCHEMA
from locusflow.sources.text import read_lines, read_numbered_lines
from locusflow.sources.vcf_text import malformed_lines, parse_vcf_lines, records_from_text, vcf_scan

# (chrom, pos, ref, alt, info, sample) in file order; FORMAT is GT:DP.
ROWS = [
    ("cA", 100, "A", "C", "DP=10", "0/1:10"),
    ("cA", 100, "A", "C", "DP=90", "0/1:90"),
    ("cA", 200, "G", "T", "DP=40", "0/1:40"),
    ("cA", 200, "G", "A", "DP=99", "1/1:99"),
    ("cA", 300, "C", "T", "DP=40", "0/1:39"),
    ("cB", 200, "T", "G", "DP=50;DB", "0/1:50"),
    ("cB", 501, "TA", "T", "DP=60", "0/1:60"),
    ("cC", 700, "A", "C,G", "DP=70", "1/2:70"),
    ("cD", 900, "C", "A", "DP=80", "0/1:80"),
    ("cE", 50, "G", "C", "DP=5", "0/1:5"),
    ("cC", 800, "T", "A", "DB", "0/1"),
    ("cC", 800, "T", "A", "DP=95", "0/1:95"),
]
NAMES = [("cA", "one"), ("cB", "one"), ("cC", "two"), ("cE", "three"), ("cZ", "four")]


def records_df(spark, rows=ROWS, path="/made/up.vcf"):
    data = [
        (i + 1, path, i + 1, c, p, None, r, a, 50.0, None, info, "GT:DP", [s])
        for i, (c, p, r, a, info, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CALL_RECORD_SCHEMA)


def names_df(spark, names=NAMES):
    return spark.createDataFrame(names, "chrom string, custom_name string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_before_threshold_and_boundary(spark):
    got = extract_first_calls(records_df(spark, ROWS[:10]), 40, on_null="error")
    assert rows_of(got) == sorted(
        [("cA", 200, 40, "G", "T"), ("cB", 200, 50, "T", "G"), ("cB", 501, 60, "TA", "T"),
         ("cC", 700, 70, "A", "C,G"), ("cD", 900, 80, "C", "A")]
    )


def test_null_depth_of_first_call_fails_by_default(spark):
    with pytest.raises(Exception, match="null depth"):
        extract_first_calls(records_df(spark), 40, on_null="error").collect()


def test_null_depth_on_later_duplicate_is_not_an_error(spark):
    rows = ROWS[:10] + [("cC", 800, "T", "A", "DP=95", "0/1:95"), ("cC", 800, "T", "A", "DB", "0/1")]
    got = extract_first_calls(records_df(spark, rows), 40, on_null="error")
    assert ("cC", 800, 95, "T", "A") in rows_of(got)


def test_drop_mode_and_info_depth(spark):
    fmt = extract_first_calls(records_df(spark), 40, on_null="drop")
    assert ("cA", 300, 39, "C", "T") not in rows_of(fmt)
    info = extract_first_calls(records_df(spark), 40, depth_source="info", on_null="drop")
    assert ("cA", 300, 40, "C", "T") in rows_of(info)


def test_higher_threshold_gives_subset(spark):
    recs = records_df(spark)
    for lo, hi in [(0, 40), (40, 60), (60, 90)]:
        a = set(rows_of(extract_first_calls(recs, lo, on_null="drop")))
        b = set(rows_of(extract_first_calls(recs, hi, on_null="drop")))
        assert b <= a


def test_report_merges_shared_names(spark):
    got = report.variant_report(records_df(spark), names_df(spark), 40, on_null="drop")
    assert rows_of(got) == [("one", 3, pytest.approx(901 / 3)), ("two", 1, 700.0)]


LINES = ["a;b;c", "a2;;c", ";b", '"q"; b', "t;x\r", "e;f;;"]


def parsed(spark, lines):
    df = spark.createDataFrame([("d", i + 1, l) for i, l in enumerate(lines)], "dict_name string, line_no int, line string")
    return rows_of(dictionary.dictionary_scan(df))


def test_dictionary_parsing(spark):
    got = parsed(spark, LINES)
    assert got == sorted(
        [("d", 1, "a", "b"), ("d", 2, "a2", ""), ("d", 3, "", "b"), ("d", 4, '"q"', " b"), ("d", 5, "t", "x"), ("d", 6, "e", "f")]
    )


@pytest.mark.parametrize("bad", [["a"], ["a;"], [";"], [""], ["a;b", "a;b"]])
def test_invalid_dictionaries_are_rejected(spark, bad):
    df = spark.createDataFrame([("d", i + 1, l) for i, l in enumerate(bad)], "dict_name string, line_no int, line string")
    with pytest.raises(ValueError):
        dictionary.load_dictionary(spark, df, "d")


def test_change_contig_names_writes_and_summarizes(spark, scratch):
    src = f"{scratch}/calls.parquet"
    stored = extract.extract_snps(spark, _write_records(spark, src), 40, on_null="drop", out_dir=scratch)
    assert stored.endswith("calls.parquet.LargerThenCoverage-40.parquet")
    path, summary = rename.change_contig_names(spark, stored, names_df(spark), out_dir=scratch)
    assert path.endswith(".CSV-Mapped.parquet")
    assert spark.read.parquet(path).columns == ["chrom", "pos", "dp", "ref", "alt"]
    assert rows_of(summary) == [("one", 3, pytest.approx(901 / 3)), ("two", 1, 700.0)]
    # a second run overwrites rather than appends
    rename.change_contig_names(spark, stored, names_df(spark), out_dir=scratch)
    assert spark.read.parquet(path).count() == 4


def test_bad_dictionary_writes_nothing(spark, scratch):
    stored = storage.write_variants(extract_first_calls(records_df(spark), 0, on_null="drop"), f"{scratch}/s.parquet")
    with pytest.raises(ValueError):
        rename.change_contig_names(spark, stored, names_df(spark, NAMES + [("cA", "again")]), out_dir=scratch)
    assert not os.path.exists(f"{scratch}/s.parquet.CSV-Mapped.parquet")


def test_reordered_parquet_columns_are_read_by_name(spark, scratch):
    df = extract_first_calls(records_df(spark), 0, on_null="drop")
    df.select("alt", "ref", "dp", "pos", "chrom").write.parquet(f"{scratch}/r.parquet")
    assert rows_of(storage.parquet_scan(spark, f"{scratch}/r.parquet")) == rows_of(df)


def test_restartable_extraction_and_idempotent_merge(spark, scratch):
    src = _write_records(spark, f"{scratch}/calls.parquet")
    one = extract.extract_snps(spark, src, 40, on_null="drop", out_dir=f"{scratch}/plain")
    again = extract.extract_snps_restartable(spark, src, 40, f"{scratch}/stage", out_dir=f"{scratch}/r", on_null="drop")
    again = extract.extract_snps_restartable(spark, src, 40, f"{scratch}/stage", out_dir=f"{scratch}/r", on_null="drop")
    assert rows_of(spark.read.parquet(again)) == rows_of(spark.read.parquet(one))
    stored = storage.write_variants(spark.read.parquet(one).limit(2), f"{scratch}/stored.parquet")
    first = extract.merge_new_calls_into_stored(spark, stored, records_df(spark), 40, f"{scratch}/merged1")
    second = extract.merge_new_calls_into_stored(spark, first, records_df(spark), 40, f"{scratch}/merged2")
    assert rows_of(spark.read.parquet(first)) == rows_of(spark.read.parquet(second))


def test_restart_notices_changed_input_and_half_written_stage(spark, scratch):
    src = f"{scratch}/calls.parquet"
    run = lambda: extract.extract_snps_restartable(spark, src, 40, f"{scratch}/stage", out_dir=scratch, on_null="drop")
    records_df(spark, ROWS[2:3]).write.parquet(src)
    assert spark.read.parquet(run()).count() == 1
    records_df(spark, ROWS[5:7]).write.mode("append").parquet(src)
    assert spark.read.parquet(run()).count() == 3
    for stage in os.listdir(f"{scratch}/stage"):  # as if the runs had been killed while staging
        os.rename(f"{scratch}/stage/{stage}/_SUCCESS", f"{scratch}/stage/{stage}/part-half-written")
    assert spark.read.parquet(run()).count() == 3


def test_merge_replaces_the_table_whole(spark, scratch, monkeypatch):
    path = storage.write_variants(extract_first_calls(records_df(spark, ROWS[2:3]), 40), f"{scratch}/t.parquet")
    merge = lambda: extract.merge_new_calls_into_stored(spark, path, records_df(spark), 40)
    count = lambda: storage.parquet_scan(spark, path).count()

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # killed before the new table is complete
        m.setattr(storage, "write_variants", killed)
        with pytest.raises(KeyboardInterrupt):
            merge()
    assert count() == 1
    def counting(step):  # the table can be read whole before and after every step
        def counted(*args):
            before = count()
            result = step(*args)
            assert count() >= before > 0
            return result

        return counted

    old = storage.parquet_scan(spark, path)
    with monkeypatch.context() as m:
        m.setattr(storage, "rename", counting(storage.rename))
        m.setattr(storage, "write_variants", counting(storage.write_variants))
        merge()
    assert count() == 5 and old.count() == 1
    assert storage.parquet_scan(spark, merge()).count() == count() == 5


def test_extraction_of_vcf_files(spark, scratch):
    os.makedirs(f"{scratch}/vcf/sub dir")
    with open(f"{scratch}/vcf/a.vcf", "w") as f:
        f.write(_vcf_text(crlf=True))
    with gzip.open(f"{scratch}/vcf/sub dir/b.vcf.gz", "wt") as f:
        f.write(_vcf_text(ROWS[:2]))
    for source in ("format", "info", "format"):
        paths = extract.extract_vcf_files(spark, f"{scratch}/vcf", 40, source, "drop")
        assert sorted(p.split("/vcf/")[1] for p in paths) == [
            "a.vcf.LargerThenCoverage-40.parquet", "sub dir/b.vcf.gz.LargerThenCoverage-40.parquet"
        ]
        want = extract_first_calls(records_df(spark), 40, source, "drop")
        assert rows_of(storage.parquet_scan(spark, min(paths))) == rows_of(want)
        assert storage.parquet_scan(spark, max(paths)).count() == 0
    assert len(extract.extract_vcf_files(spark, f"{scratch}/vcf/a.vcf", 40, on_null="drop")) == 1
    odd = f"{scratch}/calls [1]{{x}}.txt"
    os.rename(f"{scratch}/vcf/a.vcf", odd)
    (path,) = extract.extract_vcf_files(spark, odd.replace("[", "?").replace("{", "?"), 40, on_null="drop")
    assert path.endswith("/calls [1]{x}.txt.LargerThenCoverage-40.parquet")
    assert rows_of(storage.parquet_scan(spark, path.replace("[", "?").replace("{", "?"))) == rows_of(
        extract_first_calls(records_df(spark), 40, on_null="drop")
    )
    with pytest.raises(FileNotFoundError):
        extract.extract_vcf_files(spark, f"{scratch}/vcf", 40, names="*.bcf")


def test_renaming_with_a_dictionary_file(spark, scratch):
    stored = storage.write_variants(extract_first_calls(records_df(spark), 40, on_null="drop"), f"{scratch}/s.parquet")
    with open(f"{scratch}/names.csv", "w") as f:
        f.write("".join(f"{contig};{name}\r\n" for contig, name in NAMES))
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("cA;one\n\ncB;two\n")
    with pytest.raises(ValueError, match="missing_name"):
        rename.change_contig_names_from_file(spark, stored, f"{scratch}/bad.csv")
    assert not os.path.exists(f"{stored}.CSV-Mapped.parquet")
    path, summary = rename.change_contig_names_from_file(spark, stored, f"{scratch}/names.csv")
    assert path == f"{stored}.CSV-Mapped.parquet" and spark.read.parquet(path).count() == 4
    assert rows_of(summary) == [("one", 3, pytest.approx(901 / 3)), ("two", 1, 700.0)]


def _write_records(spark, path):
    records_df(spark).write.mode("overwrite").parquet(path)
    return path


def _vcf_text(rows=ROWS, crlf=False):
    head = ["##fileformat=VCFv4.1", '##INFO=<ID=DP,Number=1,Type=Integer,Description="Depth">',
            "##contig=<ID=cA,length=1000>", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]
    body = [f"{c}\t{p}\t.\t{r}\t{a}\t50\t.\t{i}\tGT:DP\t{s}" for c, p, r, a, i, s in rows]
    end = "\r\n" if crlf else "\n"
    return end.join(head + body) + end


def test_text_files_plain_gzip_and_splits(spark, scratch):
    os.makedirs(f"{scratch}/vcf/sub")
    with open(f"{scratch}/vcf/a.vcf", "w") as f:
        f.write(_vcf_text(crlf=True))
    with gzip.open(f"{scratch}/vcf/sub/b.vcf.gz", "wt") as f:
        f.write(_vcf_text(ROWS[:10]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_numbered_lines(spark, f"{scratch}/vcf")
        got = {(r.file_path.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("a.vcf", 5)].startswith("cA\t100") and got[("b.vcf.gz", 14)].startswith("cE\t50")
    assert len(got) == 16 + 14
    recs = records_from_text(parse_vcf_lines(lines)).where(F.col("file_path").endswith("b.vcf.gz"))
    assert rows_of(extract_first_calls(recs, 40, on_null="error")) == rows_of(
        extract_first_calls(records_df(spark, ROWS[:10]), 40, on_null="error")
    )


def test_no_line_is_lost_when_cores_come_or_go(spark, scratch):
    n = 600_000
    with open(f"{scratch}/long.vcf", "w") as f:
        f.writelines(f"{k}\t{'x' * 55}\n" for k in range(1, n + 1))
    number = F.split("line", "\t")[0].cast("long")
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        lines, unnumbered = read_numbered_lines(spark, scratch), read_lines(spark, scratch)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
        assert lines.agg(F.count("*"), F.count_if(F.col("line_no") == number)).first()[:] == (n, n)
        assert lines.where("line_no = 300000").select(number).first()[0] == 300_000
        steps = unnumbered.select((number - F.lag(number, 1, 0).over(Window.partitionBy("file_path").orderBy("place"))).alias("step"))
        assert steps.groupBy("step").count().collect() == [(1, n)]
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_scan_and_quarantine(spark):
    text = [
        "##fileformat=VCFv4.1", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
        "c1\t10\t.\tA\tC\t.\t.\tDP=3\tGT\t0/1",
        "c1 20 . A C", "c1\t12.0\t.\tA\tC\t1\t.\t.\tGT\t0/1", "", "c1\t30\trs1\tA\tC\tx\tPASS\tDP=1",
    ]
    lines = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(text)], "file_path string, line_no long, line string")
    scanned = {r.line_no: r for r in vcf_scan(lines).collect()}
    assert set(scanned) == {3, 7}
    assert scanned[3].qual is None and scanned[3].samples == ["0/1"]
    assert scanned[7].id == "rs1" and scanned[7].format is None and scanned[7].samples == []
    bad = {r.line_no: r.problem for r in malformed_lines(lines).collect()}
    assert bad == {4: "too_few_fields", 5: "bad_pos", 7: "sample_count"}


def test_read_vcf_files_equals_scan_of_lines(spark, scratch):
    from locusflow.sources.vcf_text import read_vcf, read_vcf_header, vcf_header

    os.makedirs(f"{scratch}/v")
    with gzip.open(f"{scratch}/v/c.vcf.gz", "wt") as f:
        f.write(_vcf_text())
    lines = read_numbered_lines(spark, f"{scratch}/v")
    assert rows_of(read_vcf(spark, f"{scratch}/v")) == rows_of(vcf_scan(lines))
    header = {(r.kind, r.id, r.idx) for r in read_vcf_header(spark, f"{scratch}/v").collect()}
    assert header == {("INFO", "DP", 0), ("contig", "cA", 0), ("sample", "S1", 0)}
    assert read_vcf_header(spark, f"{scratch}/v").count() == vcf_header(lines).count()


def test_clean_records_are_stored_whole_and_quarantined_ones_once(spark, scratch):
    rows = [("a", "1", 5, "A", "T"), ("a", "1", 5, "A", "T"), ("b", "1", 11, "A", "T"), ("b", "1", 11, "A", "T"), ("c", "2", 5, "A", "T"),
            ("d", "1", None, "A", "T"), ("e", "1", 5, "a", "T"), ("f", "1", 5, "A", "*,")]
    table = spark.createDataFrame(rows, "record_id string, chrom string, pos long, ref string, alt string")
    catalog = spark.createDataFrame([("1", 10)], "chrom string, length long")
    record_ops.split_clean_and_quarantined(table, catalog, f"{scratch}/clean", f"{scratch}/quarantine")
    clean, aside = (spark.read.parquet(f"{scratch}/{name}") for name in ("clean", "quarantine"))
    assert [tuple(r) for r in clean.collect()] == rows[:2]
    assert sorted((r["record_id"], r["problem"]) for r in aside.collect()) == [
        ("b", "out_of_range"), ("c", "unknown_contig"), ("d", "no_position"), ("e", "bad_allele"), ("f", "bad_allele")]


def test_withdrawn_files_leave_the_stored_table_as_if_never_read(spark, scratch):
    row = lambda file, pos, dp: (pos + dp, file, 1, "1", pos, "A", "T", "GT:DP", [f"0/1:{dp}"])
    rows = [row("a", 1, 50), row("b", 1, 60), row("a", 2, 50), row("b", 2, 5), row("a", 3, 5), row("b", 3, 70), row("a", 4, 80), row("b", 5, 80)]
    calls = spark.createDataFrame(rows, "record_id long, file_path string, line_no long, chrom string, pos long, ref string, alt string, "
                                  "format string, samples array<string>")
    faulty = spark.createDataFrame([("a",), ("a",), ("c",)], "file_path string")
    path = storage.publish(spark, extract_first_calls(calls, 40, on_null="drop"), f"{scratch}/snps")
    changes = withdraw.withdraw_files(spark, path, calls, faulty, 40)
    assert {(r["pos"], r["change"], r["dp"]) for r in changes.collect()} == {(1, "replaced", 60), (2, "removed", None), (3, "added", 70), (4, "removed", None)}
    left = {(r["pos"], r["dp"]) for r in storage.parquet_scan(spark, f"{scratch}/snps").collect()}
    assert left == {(1, 60), (3, 70), (5, 80)}
    assert withdraw.withdraw_files(spark, f"{scratch}/snps", calls, faulty, 40).count() == 0
