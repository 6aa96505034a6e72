"""Removing near-duplicate lines across documents.

Each distinct line gets a MinHash signature of its character shingles.  Lines
that share a band of it are compared exactly, and lines that are similar enough
form components, of which one line stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.llm.components import connected_components
from locusflow.llm.tables import stored

#: Characters in a shingle, and the Jaccard similarity from which lines are duplicates.
SHINGLE, SIMILAR = 7, 0.8
#: A line at the threshold shares a band with a probability over 99 %.
BANDS, BAND_ROWS = 10, 4
#: Characters whose shingles are hashed at once.
BLOCK_CHARS = 1 << 20
#: Characters of lines that are compared with each other at once, about.
LIST_CHARS = 1 << 20
#: Lines of a large group, about, that each of its blocks is compared with.
SHARED_LINES = 16
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Bit of a band code that tells of more lines with this code in the same batch.
MORE = np.uint64(1)


def signatures(lines: list[str]) -> np.ndarray:
    """One 64-bit code for each line and band.

    One hash of each shingle gives a bin and a value; a bin keeps its smallest
    value, and an empty bin takes that of the next bin that has one.  Lines
    shorter than a shingle are filled up.
    """
    lines, bins = [x.ljust(SHINGLE, "\0") for x in lines], BANDS * BAND_ROWS
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(hashes)]
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    inside = np.ones(len(codes), bool)
    inside[(np.cumsum(length)[:, None] - np.arange(1, SHINGLE)).ravel()] = False  # shingles over the end of a line
    hashes, owner = hashes[inside[: len(hashes)]], np.repeat(np.arange(len(lines)), length - SHINGLE + 1)
    least = np.full(len(lines) * bins, EMPTY)
    np.minimum.at(least, owner * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64), hashes)
    least = least.reshape(-1, bins)
    while (gaps := least == EMPTY).any():
        least = np.where(gaps, np.roll(least, -1, axis=1), least)
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = (bands ^ least[:, k::BAND_ROWS]) * np.uint64(0xFF51AFD7ED558CCD)
        bands ^= bands >> np.uint64(29)
    return bands * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)


def stripped(line: Column) -> Column:
    """The line without ASCII white space at its ends."""
    return F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` of all lines that are not blank, numbered from 0."""
    return (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", stripped(F.col("line")))
        .where("line <> ''")
    )


def _band_groups(lines: DataFrame, parts: int) -> DataFrame:
    """``(group, key)``: keys of distinct lines that share a band with the line ``group``, the smallest key among them.

    The bands of near copies mostly have the same smallest key, so a line is in
    few groups.  Bands travel as arrays, one for each batch and range of band
    codes, with only the smallest key of each code in the batch.  The other keys
    are dealt out evenly and get their group by a join, so no task needs all
    lines of a common code.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = dict(sorted(zip(batch.column(0).to_pylist(), batch.column(1)), key=lambda row: row[0]))
            keys, some, size, codes = np.fromiter(found, np.int64, len(found)), [], 0, []
            for line in found.values():
                some.append(line.as_py())
                size += len(some[-1])
                if size > BLOCK_CHARS:
                    codes.append(signatures(some))
                    some, size = [], 0
            codes = np.concatenate([*codes, *([signatures(some)] if some else [])]).ravel() & ~MORE
            order = np.argsort(codes, kind="stable")  # keys of one code stay in ascending order
            codes, keys = codes[order], np.repeat(keys, BANDS)[order]
            first = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
            more = np.append(~first[1:], False)[first]
            least, rest = (codes[first] | more, keys[first]), (codes[~first], keys[~first])
            part = ((least[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            rows = [(k, *(x[cuts[k] : cuts[k + 1]] for x in least)) for k in range(parts) if cuts[k] < cuts[k + 1]]
            if len(rest[0]):
                rows.append((parts + int(np.bitwise_xor.reduce(rest[1])) % parts, *rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, *_ in rows], pa.int32()), *(pa.array([row[x].tobytes() for row in rows], pa.binary()) for x in (1, 2))],
                ["part", "codes", "keys"],
            )

    def group(rows: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint64)
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.int64)
        if rows["part"][0].as_py() >= parts:
            return pa.table({"code": codes.view(np.int64), "group": pa.nulls(len(keys), pa.int64()), "key": keys})
        more, codes = codes & MORE, codes & ~MORE
        order = np.lexsort((keys, codes))
        codes, keys, more = codes[order], keys[order], more[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        sizes = np.diff(np.append(starts, len(codes)))
        several = np.maximum.reduceat(more, starts) > 0
        least, new = np.repeat(keys[starts], sizes), np.append(True, (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1]))
        shared = new & np.repeat(several | (np.add.reduceat(new.astype(np.int64), starts) > 1), sizes)
        asked = starts[several]
        return pa.table({
            "code": pa.concat_arrays([pa.nulls(int(shared.sum()), pa.int64()), pa.array(codes[asked].view(np.int64))]),
            "group": np.concatenate([least[shared], keys[asked]]),
            "key": pa.concat_arrays([pa.array(keys[shared]), pa.nulls(len(asked), pa.int64())]),
        })

    packed = lines.select("key", "line").mapInArrow(sign, "part int, codes binary, keys binary")
    found = stored(packed.groupBy("part").applyInArrow(group, "code long, group long, key long"), "line_bands")
    others = found.where("group is null").select("code", "key").distinct()
    others = others.join(found.where("key is null").select("code", "group"), "code").select("group", "key")
    return found.where("code is null").select("group", "key").union(others).distinct()


def shingles_of(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def similar_links(lines: Iterable[tuple[int, str]], similar: float) -> Iterator[tuple[int, int]]:
    """Links between keys that connect lines as all pairs with Jaccard similarity ``similar`` would.

    Breadth-first: a line is compared with those not reached yet, so a group of
    near copies costs few comparisons.
    """
    rest = [(key, shingles_of(line)) for key, line in lines]
    while rest:
        front = [rest.pop()]
        while front and rest:
            (here, shingles), apart = front.pop(), []
            for other in rest:
                both = min(len(shingles), len(other[1]))  # at most; lines of too different size need no closer look
                if both >= similar * max(len(shingles), len(other[1])):
                    both = len(shingles & other[1])
                if both >= similar * (len(shingles) + len(other[1]) - both):
                    yield here, other[0]
                    front.append(other)
                else:
                    apart.append(other)
            rest = apart


def links_between(outer: list[dict], inner: list[dict], main: int, similar: float) -> Iterator[tuple[int, int]]:
    """Links of lines in ``outer`` to lines in ``inner``, one at least for any two classes with a similar pair.

    Lines have ``class``, ``key`` and ``line``.  Lines outside the class ``main``
    are in ``outer`` and ``inner`` of some call each, so of two such classes only
    the larger number looks for the smaller one.
    """
    classes: dict[int, list[tuple[int, set[str]]]] = {}
    for x in inner:
        classes.setdefault(x["class"], []).append((x["key"], shingles_of(x["line"])))
    linked = set()
    for x in outer:
        here, shingles = x["class"], shingles_of(x["line"])
        for there, members in classes.items():
            if (there != main and there >= here) or (here, there) in linked:
                continue
            for key, others in members:
                both = min(len(shingles), len(others))
                if both >= similar * max(len(shingles), len(others)):
                    both = len(shingles & others)
                if both >= similar * (len(shingles) + len(others) - both):
                    yield x["key"], key
                    linked.add((here, there))
                    break


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _blocks(chars: Column, list_chars: int) -> Column:
    """Number of blocks for lines of so many characters; a list has room for two."""
    return F.ceil(2 * chars / list_chars)


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def large_groups(alike: DataFrame, list_chars: int) -> DataFrame:
    """``(group, n, blocks)`` of groups with more than ``list_chars`` characters."""
    totals = alike.groupBy("group").agg(F.sum("chars").alias("total"), F.count("*").alias("n")).where((F.col("total") > list_chars) & (F.col("n") > 2))
    return totals.select("group", "n", F.least("n", _blocks(F.col("total"), list_chars)).cast("int").alias("blocks"))


def block_lists(alike: DataFrame, large: DataFrame) -> DataFrame:
    """``(members)``: the lines of each small group, and of each block of a large one with the lines that all its blocks get."""
    everywhere = F.pmod(F.xxhash64("key", F.lit("shared")), F.col("n")) < SHARED_LINES
    own = F.when(F.col("n").isNull(), F.array(F.lit(0))).when(everywhere, _every("blocks")).otherwise(F.array(_block("blocks")))
    lists = alike.join(large, "group", "left").withColumn("block", F.explode(own)).groupBy("group", "block")
    return lists.agg(F.collect_list(F.struct("key", "line")).alias("members")).where(F.size("members") > 1).select("members")


def similar_classes(alike: DataFrame, similar: float, list_chars: int) -> DataFrame:
    """``(node, component)`` of lines that similar pairs within groups connect.

    ``alike`` has ``group, key, line, chars``.  A group of more than
    ``list_chars`` characters is dealt into blocks by hash.  Each block is
    compared within itself and with a few lines that all blocks of the group
    get, which connects any number of near copies in linear time.  Only lines
    that are then outside the largest class of their group are compared with
    the whole group.
    """
    # Few groups are large, so that Spark sees a small table here and broadcasts it.
    large = stored(large_groups(alike, list_chars), "large_line_groups")
    lists = block_lists(alike, large)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pairs([link for keys, lines in zip(*(c.to_pylist() for c in batch.columns)) for link in similar_links(zip(keys, lines), similar)])

    classes = connected_components(lists.select("members.key", "members.line").mapInArrow(within, "a long, b long"))
    if large.isEmpty():
        return classes
    classes = stored(classes, "line_classes")
    members = alike.join(large, "group").join(classes, F.col("key") == F.col("node"), "left").withColumn("class", F.coalesce("component", "key"))
    sizes = members.groupBy("group", "class").agg(F.sum("chars").alias("chars"), F.count("*").alias("n"))
    sizes = sizes.groupBy("group").agg(F.max(F.struct("chars", "n", "class")).alias("main"), F.sum("chars").alias("chars"), F.sum("n").alias("n"))
    left = F.least(F.col("n") - F.col("main.n"), _blocks(F.col("chars") - F.col("main.chars"), list_chars)).cast("int")
    divided = stored(sizes.select("group", F.col("main.class").alias("main"), left.alias("outer_blocks")).where("outer_blocks > 0"), "divided_line_groups")
    if divided.isEmpty():
        return classes
    members = members.join(divided, "group")
    line = F.struct("class", "key", "line")
    outer = members.where("class <> main").select(
        "group", "main", _block("outer_blocks").alias("row"), F.explode(_every("blocks")).alias("column"), line.alias("outer"), F.lit(None).alias("inner")
    )
    inner = members.select(
        "group", "main", F.explode(_every("outer_blocks")).alias("row"), _block("blocks").alias("column"), F.lit(None).alias("outer"), line.alias("inner")
    )
    lists = outer.union(inner).groupBy("group", "main", "row", "column").agg(F.collect_list("outer").alias("outer"), F.collect_list("inner").alias("inner"))

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows))
            yield _pairs([link for row in rows for link in links_between(row["outer"], row["inner"], row["main"], similar)])

    found = lists.select("outer", "inner", "main").mapInArrow(between, "a long, b long")
    return connected_components(found.union(classes.select("node", "component")))


def repeated_lines(docs: DataFrame, similar: float = SIMILAR, list_chars: int = LIST_CHARS) -> DataFrame:
    """``(doc_id, line_no, kept_doc, kept_line)`` of the lines that go, with the line that stands for them.

    Of similar lines the first one stays: that of the smallest ``doc_id``, and
    in it the smallest number.  Blank lines are left alone.  Lines that share a
    band are compared in lists of about ``list_chars`` characters at most.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = document_lines(docs).withColumn("key", F.xxhash64("line"))
    groups = stored(_band_groups(texts, parts), "line_groups")
    shared = texts.join(groups.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("line").alias("line"))
    alike = groups.join(stored(shared.withColumn("chars", F.length("line")), "shared_lines"), "key")
    same = similar_classes(alike, similar, list_chars)
    places = texts.select("doc_id", "line_no", "key").join(same, F.col("key") == F.col("node"), "left")
    places = stored(places.select("doc_id", "line_no", F.coalesce("component", "key").alias("class")), "line_places")
    first = places.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count("*").alias("n"))
    return (
        places.join(first.where("n > 1").drop("n"), "class")
        .where("struct(doc_id, line_no) <> kept")
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc"), F.col("kept.line_no").alias("kept_line"))
    )


def without_repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, all columns kept.

    Documents that lose all their lines go; those that had none stay, and so do
    null texts.  If the table has ``n_chars``, it is counted anew.
    """
    gone = repeated_lines(docs, similar).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    whole = docs.select(F.struct("*").alias("doc"))  # no column of the documents can clash with those added here
    joined = whole.join(gone, F.col("doc.doc_id") == F.col("doc_id"), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    left = joined.select("doc", "gone", text.alias("left")).where(F.col("gone").isNull() | (stripped(F.col("left")) != ""))
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return left.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
