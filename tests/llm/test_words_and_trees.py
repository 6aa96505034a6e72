"""Token automaton, Merkle tree, spelling variants and ledger against plain versions, on rows made up for the tests."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from locusflow.llm import automaton, bpe, language, lines, merkle, mixing, quality, spelling
from locusflow.llm.token_counts import TokenLedger
from locusflow.session import job_dir
from locusflow.sources import storage

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, place string"


def test_automaton_gives_the_tokens_of_the_library(spark):
    known = Tokenizer.from_file(WORD_TOKENIZER)
    rng = np.random.default_rng(1)
    texts = [
        None, "", " \n\t", "IT'S  a don't <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "a" * 3000, "aaa aaaa aaaaa", "1234 ½ ²", "İ ΣΑΣ é ́a",
        "\x1c\x1da\x85b c d", "\U0001f600\U0001f1e6 漢字",
        *["".join(map(chr, rng.integers(32, [127, 0x250, 0xD7FF][k % 3], 200))) for k in range(60)],
    ]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids string")
    found = automaton.decode(automaton.encode(rows, WORD_TOKENIZER), WORD_TOKENIZER).collect()
    assert len(found) == 2 * len(texts)
    for doc_id, ids, decoded in found:
        want = known.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == known.decode(want, skip_special_tokens=False)
    assert Counter(map(tuple, automaton.encode(rows, WORD_TOKENIZER, decoded=True).collect())) == Counter(map(tuple, found))
    assert automaton.encode(rows.where("false"), WORD_TOKENIZER).count() == 0


def test_each_distinct_field_is_encoded_once(monkeypatch):
    met = Counter()
    encoded = automaton._Encoder.encoded
    monkeypatch.setattr(automaton._Encoder, "encoded", lambda self, field: met.update([field]) or encoded(self, field))
    monkeypatch.setattr(automaton, "PART_BYTES", 64)
    texts = ["Für  élan, ÀÉÎ ª²x÷ \u00a0ÿ", None, "", "for the élan, " * 9, "İx ŒUVRE ǅ\u00adz ȟ Ƞ ſ", "the the"] * 4
    known, encoder = Tokenizer.from_file(WORD_TOKENIZER), automaton._Encoder(WORD_TOKENIZER)
    rows = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    parts = list(automaton._parts([rows, rows.slice(0, 0)]))
    assert len(parts) > 4 and sum(part.num_rows for part in parts) == len(texts)
    ids = [x for part in parts for x in encoder.encode(part.column(1)).to_pylist()]
    want = [known.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == want
    assert set(met.values()) == {1}


def test_automaton_equals_merging_by_rank():
    merges = [("a", "b"), ("b", "a"), ("a", "a"), ("ab", "a"), ("aa", "b"), ("ba", "ba"), ("c", "ab"), ("x", "y")]
    vocabulary = {token: k for k, token in enumerate(["a", "b", "c", *(a + b for a, b in merges)])}
    coded = automaton.Automaton(vocabulary, merges)
    rng = np.random.default_rng(2)
    for _ in range(2000):
        word = "".join(rng.choice(list("aabbc"), rng.integers(1, 12)))
        parts = list(word)
        for first, second in merges:
            k = 0
            while k < len(parts) - 1:
                if (parts[k], parts[k + 1]) == (first, second):
                    parts[k : k + 2] = [first + second]
                k += 1
        assert coded.encode(word) == [vocabulary[p] for p in parts], word
    with pytest.raises(ValueError, match="no path"):
        coded.encode("abz")


def test_new_letters_are_left_to_the_tokenizer(spark):
    import tiktoken

    texts = ["a\U0001e900's b", "ẞ's ok", "x\U00031350's  y \n z"]
    whole = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for doc_id, ids in bpe.encode(rows, RANKS).collect():
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode_ordinary(texts[doc_id])


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each node the siblings on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place - place % 3
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 3])))
            places[i] = place // 3
        nodes = [_hash(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 7])
def test_merkle_tree_equals_a_plain_one(spark, height):
    rows = [(i, "big", "en", i, f"text {i}\n", f"text {i}\n" if i % 3 else f"text {i}", "extra") for i in range(40)]
    rows += [(100, None, None, None, None, None, "extra"), (101, "", "x", 1, "é", "e", "extra"), (102, "one", "x", 1, "", "", "extra"), (102, "one", "x", 1, "", "", "extra")]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row, text: _hash(*map(field, row[:4]), field(text))
    sources = [[r for r in rows if r[1] == s] for s in (None, "", "big", "one")]
    trees = [_tree([leaf(r, r[4]) for r in some]) for some in sources]
    root, above = _tree([subroot for subroot, _ in trees])
    want = Counter()
    for some, (subroot, paths), rest in zip(sources, trees, above):
        for row, path in zip(some, paths):
            folded = leaf(row, row[5])
            for before, after in path + rest:
                folded = _hash(before, folded, after)
            proof = _hash(*(b + a for b, a in path + rest))
            want[row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root] += 1
    table = spark.createDataFrame(rows, COLUMNS)
    found = merkle.verify(table.repartition(3), "received", height).collect()
    assert Counter(tuple(r) for r in found) == want
    assert {r["doc_id"] for r in found if not r["verified"]} == {*range(0, 40, 3), 101}
    assert merkle.verify(table.where("false"), "received").count() == 0


def _one_edit(a, b):
    edits = {a[:k] + a[k + 1 :] for k in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in edits if len(a) == len(b) + 1 else len(b) == len(a) + 1 and _one_edit(b, a)


def test_bit_sets_find_all_words_one_edit_apart():
    rng = np.random.default_rng(3)
    words = sorted({"".join(rng.choice(list("abé"), rng.integers(1, 7))) for _ in range(400)})
    found = list(spelling.near_words(words))
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if _one_edit(a, b)}


def test_spelling_variants_follow_the_most_frequent_form(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 40)  # large groups are compared in several lists
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("ab"), rng.integers(6, 9))): int(5 ** rng.integers(1, 6)) for _ in range(300)}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: min(some, key=lambda v: (-words[v], v)) for w, some in near.items() if some}
    form = {w: v for w, v in form.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {tuple(r) for r in spelling.group_variants(table).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling.group_variants(table.where("false")).count() == 0
    docs = spark.createDataFrame([("Übung übung ÜBUNGEN Letters letterS, x " * 3,), (None,), ("",), ("letters",)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs, 6, 2).collect()} == {("letters", 7), ("Übungen", 3)}


def test_a_commit_that_was_cut_off_leaves_nothing(spark, monkeypatch):
    ledger = TokenLedger(spark, job_dir(spark, "ledger"))
    total = lambda: tuple(ledger.totals().agg(F.sum("docs"), F.sum("tokens")).first())
    rows = spark.createDataFrame([(1, "s", "en", 10), (2, None, None, 5), (3, "s", "en", 7)], "doc_id long, source string, lang string, tokens long")

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(storage, "rename", killed)
        with pytest.raises(KeyboardInterrupt):
            ledger.commit("a/b=1", "v1", rows)
    assert total() == (None, None)
    for _ in range(2):
        ledger.commit("a/b=1", "v1", rows)
        assert total() == (3, 22)


def test_columns_of_any_name_pass_the_stages(spark):
    names = ["times", "mixed_id", "gone", "gone_lines", "gone_doc", "doc", "found", "left"]
    rows = [(i, f"some words of text number {i}\nand a line that all documents have", None, "s", 10, *names) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs).count() >= 20
    left = lines.without_repeated_lines(docs)
    assert left.columns == docs.columns and left.where("text LIKE '%all documents%'").count() == 1
    net = language.train(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    told = language.identified(docs, net)
    assert told.columns == docs.columns and told.where("lang IN ('aa', 'bb')").count() == 20


def test_repeated_words_of_long_texts(spark, monkeypatch):
    texts = ["a b c d e a b c x a b c", "one two three four", "a a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = lambda: sorted((r["doc_id"], r["n_repeat_words"]) for r in quality.text_statistics(docs).collect())
    short = count()
    monkeypatch.setattr(quality, "LONG", 0)
    assert count() == short == [(0, 9), (1, 0), (2, 6)]
