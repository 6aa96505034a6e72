"""BPE by a deterministic automaton over tokens.

A BPE tokenizer that is defined by merges gives every word exactly one sequence
of tokens.  Those sequences are the paths of an automaton whose arcs carry
tokens.  It starts with one arc for each letter that leads back to its only
state, and each merge in turn changes it by one gadget (:class:`Automaton`).  To
encode a word is to find the one path that spells it; to decode ids is to emit
the labels of their arcs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text, about, that are split and encoded at once.
PART_BYTES = 1 << 23
#: Fields, and words, whose ids a worker remembers, about.
REMEMBERED = 300_000
#: Transitions that a worker keeps in its table.
TRANSITIONS = 200_000
NEVER = 1 << 62
UNMERGED = (-1, -1, -1)
#: Below this letter, all versions of Unicode agree on what is a letter and on its lower case.
NEWER = "\u0220"


class Automaton:
    """Paths of tokens that merges produce.

    The gadget of the k-th merge, of ``a`` and ``b`` to ``ab``: the state after
    ``a`` is replaced by a copy without the arc ``b``, and every state with an arc
    ``a`` gets an arc ``ab``, which leads to where ``b`` leads at that time.  Copies
    share nearly all arcs, so they are not written out.  ``cut`` says which merge
    took which arc from the state after which token; a state lacks what was cut
    from it, and what the state that it is a copy of lacked before.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.table: dict[tuple[int, int], bool] = {}  # transitions that words have needed so far
        self.reach: dict[str, int] = {}  # letters of the longest token that starts with these four
        for token in vocabulary:
            size = len(token.removesuffix(suffix))
            if size >= 4:
                self.reach[token[:4]] = max(size, self.reach.get(token[:4], 0))
        self.cut: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        made = {first + second for first, second in merges}
        self.arcs = {token: number for token, number in vocabulary.items() if token not in made}
        for k, (first, second) in enumerate(merges):
            a, b = self.arcs.get(first), self.arcs.get(second)
            if a is None or b is None or not self.leads(a, b):
                continue  # no text ever comes to this merge
            if first + second in self.arcs:
                raise ValueError(f"two merges make the token {first + second!r}")
            self.cut[a, b] = k
            self.arcs[first + second] = ab = vocabulary[first + second]
            self.halves[ab] = (a, b, k)

    def leads(self, before: int, token: int) -> bool:
        """Whether the state after the token ``before`` has an arc ``token``."""
        copied = added = NEVER
        while True:  # the token that was made later is taken apart first
            if (cut := self.cut.get((before, token), NEVER)) < copied and cut <= added:
                return False
            _, last, left = self.halves.get(before, UNMERGED)
            first, _, right = self.halves.get(token, UNMERGED)
            if left > right:  # the state after ab is a copy of that after b
                before, copied = last, left
            elif right >= 0:  # the arc ab stands beside every arc a
                token, added = first, right
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """Labels of the path that spells ``word``, whose last letter carries the suffix.

        Follows the longest arc first and goes back where there is none.  Each
        beginning of the word has one path only, so no place is come to twice.
        """
        size, arcs, table, reach = len(word), self.arcs, self.table, self.reach
        if len(table) > TRANSITIONS:
            table.clear()
        path: list[int] = []
        starts, seen = [0], {0}
        begin, end = 0, min(size, reach.get(word[:4], 3))
        while begin < size:
            for end in range(end, begin, -1):
                token = arcs.get(word[begin:end] if end < size else word[begin:] + self.suffix)
                if token is not None and end not in seen:
                    if not path:
                        break
                    if (there := table.get((path[-1], token))) is None:
                        there = table[path[-1], token] = self.leads(path[-1], token)
                    if there:
                        break
            else:  # no way on from here
                if not path:
                    raise ValueError(f"no path spells {word!r}")
                end = starts.pop() - 1
                begin = starts[-1]
                path.pop()
                continue
            path.append(token)
            starts.append(end)
            seen.add(end)
            begin, end = end, min(size, end + reach.get(word[end : end + 4], 3))
        return path


def _plain_words(rules: dict) -> Callable[[str], list[str]] | None:
    """What splits printable Latin text in lower case as the tokenizer's own rules do, if they are of the usual kind.

    On such text, composing letters changes nothing.
    """
    normalizers = [step["type"] for step in rules["normalizer"].get("normalizers", [])]
    splits = rules["pre_tokenizer"].get("pretokenizers", [])
    if normalizers != ["NFC", "Replace", "Lowercase"] or [step["type"] for step in splits] != ["Split", "ByteLevel"]:
        return None
    if splits[0]["behavior"] != "Removed" or not splits[0]["invert"] or splits[1]["add_prefix_space"] or splits[1]["use_regex"]:
        return None
    find = regex.compile(splits[0]["pattern"]["Regex"]).findall
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    letters = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)}.difference(shown)))}

    def words(text: str) -> list[str]:
        if text.isascii():
            return find(text)
        return [word.encode().decode("latin-1").translate(letters) for word in find(text)]

    return words


class _Encoder:
    """Ids of texts, as little-endian unsigned 32-bit integers.

    Fields, which stand between ASCII white space, never share a token.  So each
    distinct field of the texts is encoded once, and its ids are copied to all its places.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model, added = rules["model"], rules["added_tokens"]
        if model["type"] != "BPE" or rules["decoder"] or any(
            token["single_word"] or token["lstrip"] or token["rstrip"] or token["normalized"] for token in added
        ):
            raise ValueError(f"{path} has rules that are not supported")
        self.known: dict[str, bytes] = {}
        tokenizer = Tokenizer.from_file(path)
        self.normal, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.encode_word = lru_cache(maxsize=REMEMBERED)(lambda word: array("I", automaton.encode(word)).tobytes())
        self.plain_words = _plain_words(rules)
        self.added = {token["content"]: token["id"] for token in added}
        self.find_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split

    def encode(self, texts: pa.Array) -> pa.Array:
        fields = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        places = fields.flatten().dictionary_encode()
        distinct, known = places.dictionary.to_pylist(), self.known
        ids = [self.encoded(field) if (ids := known.get(field)) is None else ids for field in distinct]
        if len(known) > REMEMBERED:
            known.clear()
        known.update(zip(distinct, ids))
        return _joined(pa.array(ids, pa.binary()).take(places.indices), pc.list_value_length(fields))

    def encoded(self, field: str) -> bytes:
        pieces = self.find_added(field) if any(map(field.__contains__, self.added)) else [field]
        if self.plain_words and pieces == [field] and field.isprintable() and (field.isascii() or max(field) < NEWER):
            return b"".join(map(self.encode_word, self.plain_words(field.lower())))
        ids = []
        for piece in pieces:
            if piece in self.added:
                ids.append(array("I", [self.added[piece]]).tobytes())
            elif piece:
                ids += [self.encode_word(word) for word, _ in self.split(self.normal(piece))]
        return b"".join(ids)


def _joined(pieces: pa.Array, counts: pa.Array) -> pa.Array:
    """Binary values, each of which joins the next ``counts`` of ``pieces``, without a copy."""
    _, offsets, data = pieces.buffers()
    starts = np.frombuffer(offsets, np.int32)[pieces.offset :]
    ends = starts[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), data])


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, whose second column has about ``PART_BYTES``."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64)
        starts = [0, *(np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(starts):
            yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


@lru_cache(maxsize=1)
def read_labels(path: str) -> dict[int, str]:
    """Tokens of a tokenizer file by their ids, special ones included."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    return {number: token for token, number in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}


@lru_cache(maxsize=1)
def _spaced_labels(path: str) -> pa.Array:
    """The token of each id from 0 on, after a space; null where an id has none."""
    labels = read_labels(path)
    return pa.array([f" {labels[k]}".encode() if k in labels else None for k in range(max(labels) + 1)], pa.binary())


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of every document: token ids as little-endian unsigned 32-bit integers.

    ``tokenizer_path`` is a tokenizer file with merges, which every executor must
    be able to read.  Its own rules normalize and split the text; its special tokens are
    found in texts, and none are added.  Only ``doc_id`` and ``text`` are used.  A null
    text counts as empty and has no ids.  Repeated rows are returned as often as they come.

    Nothing is shuffled: each worker compiles the automaton once and remembers
    the ids of words that it met.  ``decoded`` adds what :func:`decode` would
    make of the ids, without other workers for it.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            columns = {"doc_id": part.column(0), "ids": _encoder(tokenizer_path).encode(part.column(1))}
            if decoded:
                columns["decoded"] = _spelt(columns["ids"], tokenizer_path)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + (", decoded string" if decoded else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokens, schema)


def _spelt(ids: pa.Array, tokenizer_path: str) -> pa.Array:
    labels = _spaced_labels(tokenizer_path).take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
    if labels.null_count:
        raise ValueError(f"{tokenizer_path} has no token for some of the ids")
    return pc.utf8_slice_codeunits(_joined(labels, pc.divide(pc.binary_length(ids), 4)).cast(pa.string()), 1)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``decoded`` to ``(doc_id, ids)``: the labels of the ids, special tokens included, joined by spaces."""

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, _spelt(part.column(1), tokenizer_path)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(labels, "doc_id long, ids binary, decoded string")
