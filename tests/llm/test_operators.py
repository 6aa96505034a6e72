"""Operators on small rows made up for the tests, odd ones included, against plain versions of the same rules."""

import os
from collections import Counter
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from locusflow.llm import bpe, embeddings, language, lines, mixing, ngrams, quality, simhash, warc
from locusflow.llm.components import connected_components
from locusflow.llm.groups import member_lists
from locusflow.llm.token_counts import TokenLedger, count_tokens
from locusflow.session import job_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string, size string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(words))


TEXTS = [
    None, "", " \t\n", "x", "It's 12  o'clock,\r\n now!", "a" * 3000, prose(1, 300), prose(1, 300), prose(1, 299) + " end",
    prose(2, 60) + "\n" + prose(3, 60) + "\n" + prose(2, 60), "é ß 漢字 \x00 \U0001f600", "one two three " * 30, prose(4, 30000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", len(t or ""), "extra", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(100, 160)], [(5, i) for i in range(200, 240)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 240)]}


def test_members_of_large_groups_all_meet_in_lists_of_bounded_size(spark):
    rows = [("large", i, 1) for i in range(300)] + [("small", i, 1) for i in range(20)] + [("one", 0, 500), ("two", 0, 500), ("two", 1, 500)]
    table = spark.createDataFrame(rows, "name string, id long, weight long")
    lists = member_lists(table, ["name"], F.col("id"), F.col("weight"), 60).collect()
    assert max(len(r["members"]) for r in lists) < 100
    met = {(r["name"], a, b) for r in lists for a in r["members"] for b in r["members"] if a < b}
    assert met == {(name, a, b) for name, n in (("large", 300), ("small", 20), ("two", 2)) for b in range(n) for a in range(b)}
    assert member_lists(table.where("false"), ["name"], F.col("id"), F.col("weight"), 60).count() == 0


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, nothing):
    whole = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    rows = bpe.decode(bpe.encode(docs.union(docs), RANKS), RANKS).collect()
    assert len(rows) == 2 * len(TEXTS)
    for doc_id, ids, decoded in rows:
        text = TEXTS[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(decoded) == text.encode()
    assert bpe.encode(nothing, RANKS).count() == 0


def test_language_is_learnt_and_texts_without_letters_are_undetermined(spark, nothing):
    words = {"aa": "the and that with from this".split(), "bb": "der und das mit von für".split()}
    rng = np.random.default_rng(0)
    texts = [(i, " ".join(rng.choice(words[lang], 40)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    net = language.train(spark.createDataFrame([*texts, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    new = [(1, " ".join(rng.choice(words["bb"], 900)), ""), (2, None, ""), (3, "12 !?", ""), (4, "", "")]
    found = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(new, "doc_id long, text string, lang_pred string"), net).collect()}
    assert found[1]["lang_pred"] == "bb" and 0.5 < found[1]["score"] <= 1
    assert {found[i]["lang_pred"] for i in (2, 3, 4)} == {language.UNDETERMINED}
    assert language.predict(nothing, language.train(nothing)).count() == 0


def test_mix_meets_targets_and_repeats_no_document_more_than_twice(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(table).collect()
    assert sorted(found) == sorted(mixing.mix(table.repartition(7)).collect())
    taken, targets = Counter(), {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"], r["target"]] += r["taken"]
        assert r["target"] <= 2 * r["source_size"] + 1e-6
    assert all(abs(n - target) <= 20 for (_, target), n in taken.items())
    assert mixing.mix(docs).count() == len(TEXTS) and mixing.mix(nothing).count() == 0
    assert set(mixing.mixed_documents(docs).columns) == set(docs.columns)


def test_text_statistics_and_learned_rules(spark, docs, nothing):
    for r in quality.text_statistics(docs).collect():
        text = TEXTS[r["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        filled = [x for x in text.split("\n") if x.encode().split()]
        expected = (len(words), sum(map(len, words)), len(filled) - len(set(filled)), len(inside))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == expected
    good = [(i, prose(i, 80)) for i in range(120)]
    bad = [(i, prose(i, 80).replace(" ", "### ")) for i in range(120, 180)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180)] + [(5, None)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.rate_quality(table, labels).where("kept").collect()} == set(range(120))
    assert quality.rate_quality(nothing, labels).count() == 0
    assert quality.rate_quality(table, labels.where("false")).where("not kept").count() == 0


def test_fingerprints_link_as_a_full_comparison_does():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False))) for c in centres for _ in range(6)]
    prints = np.unique(np.array([*centres, *near], np.uint64))
    reached = {(int(a), int(b)) for a in prints for b in prints if int(a ^ b).bit_count() <= 4}
    masks, found = simhash.key_masks(4), set()
    for start in range(8):
        turned = {int((p << np.uint64(8 * start) | p >> np.uint64(64 - 8 * start)) if start else p): int(p) for p in prints}
        for mask in masks:
            groups = {}
            for ring in turned:
                groups.setdefault(ring & mask, []).append(ring)
            for rings in groups.values():
                for here, others in simhash.chain_links(np.array(rings, np.uint64), 4):
                    found |= {(turned[int(here)], turned[int(o)]) for o in others}
    assert found <= reached
    roots = {int(p): int(p) for p in prints}
    component = lambda links: _components(roots, links)
    assert component(found) == component(reached)


def _components(nodes, links):
    root = dict(nodes)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_near_duplicate_documents(docs, nothing):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[0]["fingerprint"] == "0" * 16 and found[0]["component_id"] == found[2]["component_id"] == 0
    assert found[6]["component_id"] == found[7]["component_id"] == 6
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 7)").count() == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_language_model_equals_its_formula_and_sums_to_one(spark, docs, nothing):
    model = ngrams.train(docs)
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    counts = Counter(w for t in tokens for w in t)
    total, known = sum(counts.values()), len(counts)
    for r in ngrams.score(docs, model).collect():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in tokens[r["doc_id"]])
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == r["n_known"] == len(tokens[r["doc_id"]])
    # one word after the beginning of a text: all known words and an unknown one
    starts = [ngrams.word_hashes(w.decode())[:1] for w in counts if w] + [np.array([ngrams.END], np.uint64), ngrams.word_hashes("unheard")[:1]]
    scores = ngrams._word_scores(model, starts)[2]
    assert (10**scores).sum() == pytest.approx(1)
    assert ngrams.score(docs, ngrams.train(nothing)).where("n_known > 0 or isnan(score)").count() == 0


def plain_pair_scores(training: list[list], texts: list[list]) -> list[float]:
    """Log10 probabilities by interpolated modified Kneser-Ney smoothing of word pairs, from dictionaries."""
    words = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["<begin>", *t], t))
    preceded = Counter(w for _, w in pairs)
    tally = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    by_pair, by_word = (ngrams.discounts(tally(c)) for c in (pairs, preceded))
    off = lambda c, by: by[min(c, 3) - 1] if c else 0
    unseen = sum(off(c, by_word) for c in preceded.values()) / len(pairs)
    after, left = Counter(), Counter()
    for (a, _), c in pairs.items():
        after[a] += c
        left[a] += off(c, by_pair)

    def chance(a, w):
        alone = (preceded[w] - off(preceded[w], by_word)) / len(pairs) + unseen / (len(words) + 1)
        return (pairs[a, w] - off(pairs[a, w], by_pair) + left[a] * alone) / after[a] if after[a] else alone

    return [sum(log10(chance(a, w)) for a, w in zip(["<begin>", *t], t)) for t in texts]


def test_language_model_scores_texts_as_a_plain_one_does(spark, docs):
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    common = " ".join(f"the w{i % 700}" for i in range(5000))  # one word before most others
    more = docs.unionByName(spark.createDataFrame([(99, common, "en", None, 0, "", "")], DOCS))
    training = [t for i, t in enumerate(tokens) if i % 3] + [[*common.encode().split(), None]]
    model = ngrams.train(more.where("doc_id % 3 <> 0 or doc_id = 99"))
    found = {r["doc_id"]: r["score"] for r in ngrams.score(more, model).collect()}
    want = plain_pair_scores(training, [*tokens, training[-1]])
    assert [found[i] for i in [*range(len(TEXTS)), 99]] == pytest.approx(want, rel=1e-9)


def test_ledger_takes_back_deleted_and_revised_counts_and_ignores_repeated_batches(spark, docs):
    ledger = TokenLedger(spark, job_dir(spark, "ledger"))
    total = lambda: tuple(ledger.totals().agg(F.sum("docs"), F.sum("tokens")).first())
    row = lambda *rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    for _ in range(2):
        ledger.commit("a", "v1", row((1, "s", "en", 10), (2, None, None, 5), (3, "s", "en", 7)))
        assert total() == (3, 22)
    for _ in range(2):
        ledger.commit("b", "v1", row((1, "t", "en", 4)), deleted=row((3, "", "", 0)).select("doc_id"))
        assert total() == (2, 9)
    assert count_tokens(docs, RANKS).where("doc_id = 0").first()["tokens"] == 0


def test_similar_lines_go_and_the_first_stays(spark, nothing):
    line = prose(9, 60)
    rows = [(1, f"{line}\n\nown line of the first"), (2, f" {line}x \r\nanother line, of the second"), (3, line), (4, None), (5, "\n"), (6, prose(8, 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("extra"))
    found = {tuple(r) for r in lines.repeated_lines(table).collect()}
    assert found == {(2, 0, 1, 0), (3, 0, 1, 0)}
    left = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(table).collect()}
    assert left == {1: rows[0][1], 2: "another line, of the second", 4: None, 5: "\n", 6: rows[5][1]}
    assert found == {tuple(r) for r in lines.repeated_lines(table, list_chars=100).collect()}
    assert lines.repeated_lines(nothing).count() == 0


def test_lines_of_a_large_group_link_as_a_full_comparison_does(spark):
    def near(seed, copies):
        return [f"{prose(seed, 20)} {i}" for i in range(copies)]

    # Two classes of near copies, a chain whose ends are not similar, and lines on their own.
    text, other = prose(20, 20), prose(21, 20)
    chain = [other[: 6 * k] + text[6 * k :] for k in range(min(len(text), len(other)) // 6)]
    rows = [(1, key, line, len(line)) for key, line in enumerate([*near(22, 400), *near(23, 90), *chain, *(prose(i, 20) for i in range(30, 50))])]
    alike = spark.createDataFrame(rows, "group long, key long, line string, chars int")
    shingles = [lines.shingles_of(r[2]) for r in rows]
    close = [(a, b) for a in range(len(rows)) for b in range(a) if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    expected = _components({i: i for i in range(len(rows))}, close)
    for list_chars in (3000, 1 << 20):
        found = {r["node"]: r["component"] for r in lines.similar_classes(alike, 0.8, list_chars).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_work_on_near_copies_of_a_line_grows_with_their_number(spark):
    compared = []
    for copies in (5000, 20000):
        alike = spark.range(copies).selectExpr("1L AS group", "id AS key", "concat('line number ', id) AS line", "100 AS chars")
        members = lines.block_lists(alike, lines.large_groups(alike, 100_000)).select(F.size("members").alias("n"))
        compared.append(members.agg(F.sum("n"), F.max("n")).first())
    assert compared[1][0] < 5 * compared[0][0] and compared[1][1] < 1000


def test_lines_of_a_common_band_are_grouped_across_batches(spark):
    same = [prose(9, 60) + f" {i}" for i in range(300)]
    table = spark.createDataFrame([(i, line) for i, line in enumerate([*same, *same[:50]])], "doc_id long, text string").repartition(4)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        keyed = table.select(F.xxhash64("text").alias("key"), F.col("text").alias("line"))
        found = {tuple(r) for r in lines._band_groups(keyed, 8).collect()}
        gone = {tuple(r) for r in lines.repeated_lines(table, list_chars=5000).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    rows = keyed.distinct().collect()
    bands = lines.signatures([r["line"] for r in rows]) & ~lines.MORE
    members = {}
    for row, codes in zip(rows, bands.tolist()):
        for code in codes:
            members.setdefault(code, set()).add(row["key"])
    assert {(min(keys), key) for keys in members.values() if len(keys) > 1 for key in keys} <= found
    assert gone == {(i, 0, 0, 0) for i in range(1, 350)}


def test_vectors_link_as_a_full_comparison_does(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([c + rng.normal(size=(8, 16)) * 0.25 for c in centres])
    exact = [[1.0, 0.0, 0.0, 0.0] + [0.0] * 12, [9.0, 3.0, 3.0, 1.0] + [0.0] * 12]  # cosine 0.9 exactly
    vectors = [*x.tolist(), x[0].tolist(), *exact, None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    found = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), tile_rows=50)
    good = np.array(vectors[:-5], float)
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9 - 1e-12
    expected = _components({i: i for i in range(len(vectors))}, zip(*map(np.ndarray.tolist, np.nonzero(close))))
    rows = found.collect()
    assert {r["vec_id"]: r["component_id"] for r in rows} == expected
    assert {r["vec_id"]: r["n_links"] for r in rows} == {i: int(close[i].sum()) - 1 if i < len(good) else 0 for i in expected}


def test_vectors_of_every_length_link_with_their_like(spark):
    vectors = [[1.0, 0.0, 2.0], [1.0, 0.0, 2.1], [0.0, 1.0, 0.0], [3.0, 4.0], [3.0, 4.0], [3.0, 4.1], [5.0], [1.0, 0.0, 2.0, 0.0]]
    found = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in found} == {
        0: (0, 1), 1: (0, 1), 2: (2, 0), 3: (3, 2), 4: (3, 2), 5: (3, 2), 6: (6, 0), 7: (7, 0)
    }


def test_archives_store_equal_payloads_once(spark):
    page = "<p>" + "long page é " * 200
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://c/ d", page), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    found = {r["page_id"]: r for r in warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    assert all(bytes(found[i]["payload"]) == (html or "").encode() for i, _, html in rows if i > 2)
    assert {found[i]["payload_bytes"] for i in (1, 2, 3)} == {len(page.encode())}
    assert warc.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pairs_of_vector_tiles_travel_by_name(spark, scratch):
    x = np.random.default_rng(8).normal(size=(300, 16))
    rows = [(i, 1, v) for i, v in enumerate(x.tolist())]
    vectors = spark.createDataFrame(rows, "first_id long, copies long, embedding array<double>")
    tiles = embeddings._tiles(vectors, embeddings.principal_axes(vectors, 16), 20, scratch).collect()
    assert len(tiles) >= 15 and max(len(str(tuple(row))) for row in tiles) < 16 * 8  # less than one vector
