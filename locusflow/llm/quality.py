"""Quality rules: text statistics and a learned list of rejection rules.

The statistics and the rules are DataFrame expressions.  The rules are learned
by sequential covering: each is a conjunction of thresholds on the statistics,
grown on one part of the labelled documents and pruned on the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.llm.tables import SPACES, stored

SYMBOLS = "#*$%&|<>"
#: Base rule: fewer words than this, or a larger share of words in repeated windows, fails.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Labelled documents that the rules are learned from, at most.
MAX_LABELLED = 20_000
#: A rule is kept if so many of the documents it rejects, in the pruning part, are labelled bad.
LEAST_PRECISION = 0.9
#: Thresholds tried for each statistic.
CUTS = 32

#: Statistics that the rules may test, by name.
MEASURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "shouts_per_word": "n_shouts / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "words": "double(n_words)",
}

_LOW = (1 << 24) - 1
#: Windows beyond which a text counts as long.
LONG = 1 << 18


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas in ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more.

    Windows are sorted by hash with their place in the low bits, so that equal
    ones are neighbours; then the places of repeated ones are walked in order.
    Texts whose places need more than a few bits are sorted by whole hash and place, which takes longer.
    """

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last"))
        return F.aggregate(places, start, step, lambda acc: acc["n"])

    def count_long(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.cast("long").alias("at"))))
        repeated = _let(
            pairs,
            lambda p: F.filter(
                p,
                lambda x, i: F.coalesce(x["w"] == F.get(p, i + 1)["w"], F.lit(False))
                | F.when(i > 0, x["w"] == F.get(p, i - 1)["w"]).otherwise(F.lit(False)),
            ),
        )
        return covered(F.sort_array(F.transform(repeated, lambda x: x["at"])))

    def count(windows: Column) -> Column:
        same = lambda a, b: (F.shiftright(a, 24) == F.shiftright(b, 24)) & (
            F.get(windows, a.bitwiseAND(_LOW).cast("int")) == F.get(windows, b.bitwiseAND(_LOW).cast("int"))
        )
        packed = F.transform(windows, lambda w, i: w.bitwiseAND(~_LOW).bitwiseOR(i.cast("long")))
        repeated = _let(
            F.sort_array(packed),
            lambda p: F.filter(
                p,
                lambda x, i: F.coalesce(same(x, F.get(p, i + 1)), F.lit(False))
                | F.when(i > 0, same(x, F.get(p, i - 1))).otherwise(F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(_LOW)))
        counted = F.when(F.size(windows) > LONG, count_long(windows)).otherwise(covered(places))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(counted)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))
    )
    return F.when(F.size(words) > 3, _let(_let(hashes, windows), count)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and the counts that the rules use; a null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols`` of
    ``SYMBOLS``; ``n_shouts``, exclamation marks; ``n_lines`` with a word and
    ``n_dup_lines`` of them that equal an earlier one; ``n_repeat_words``, words
    in 3-word windows found twice or more, the first included.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.withColumn("words", F.filter(F.split("text", SPACES), lambda w: w != ""))
    found = found.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\r\x0b\x0c", "    "))) > 0))
    without = lambda chars: F.length(F.translate("text", chars, ""))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("text") - without("!")).cast("long").alias("n_shouts"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    measure: str
    above: bool
    cut: float

    def holds(self, row: dict[str, float]) -> bool:
        value = row[self.measure]
        return value > self.cut if self.above else value <= self.cut

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def learn_rules(rows: list[tuple[dict[str, float], bool]]) -> list[Rule]:
    """An ordered list of rejection rules from ``(measures, is_bad)`` rows, empty if none is precise enough.

    Two thirds of the rows grow the rules and the rest prune them.  Rows that a
    rule covers are taken out before the next one is grown.
    """
    rules: list[Rule] = []
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    cuts = {m: _quantiles([values[m] for values, _ in grow]) for m in MEASURES} if grow else {}
    candidates = [Condition(m, above, cut) for m, at in cuts.items() for cut in at for above in (True, False)]
    while any(bad for _, bad in grow):
        rule = _pruned(_grown(grow, candidates), prune)
        if not rule or _precision(rule, prune) < LEAST_PRECISION:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not _covers(rule, r[0])] for part in (grow, prune))
    return rules


def _quantiles(values: list[float]) -> list[float]:
    values = sorted(values)
    return sorted({values[(len(values) - 1) * k // CUTS] for k in range(1, CUTS)})


def _covers(rule: Rule, values: dict[str, float]) -> bool:
    return all(c.holds(values) for c in rule)


def _counts(rule: Rule, rows: list) -> tuple[int, int]:
    labels = [bad for values, bad in rows if _covers(rule, values)]
    return sum(labels), len(labels) - sum(labels)


def _precision(rule: Rule, rows: list) -> float:
    bad, good = _counts(rule, rows)
    return bad / (bad + good) if bad else 0.0


def _grown(rows: list, candidates: list[Condition]) -> Rule:
    """Adds the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    while True:
        bad, good = _counts((), rows)
        if not good:
            return rule
        before, best, gain = log2(bad / (bad + good)), None, 1e-9
        for c in candidates:
            b, g = _counts((c,), rows)
            if b and (now := b * (log2(b / (b + g)) - before)) > gain:
                best, gain = c, now
        if best is None:
            return rule
        rule, rows = (*rule, best), [r for r in rows if best.holds(r[0])]


def _pruned(rule: Rule, rows: list) -> Rule:
    """The first conditions of ``rule`` that tell bad from good best on rows it was not grown on."""
    worth = lambda n: (lambda bad, good: (bad - good) / max(bad + good, 1))(*_counts(rule[:n], rows))
    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row of statistics, from 1; null if none does."""
    tests = [reduce(lambda a, b: a & b, [c.column() for c in rule]) for rule in rules]
    return F.coalesce(F.lit(None).cast("int"), *[F.when(test, F.lit(n)) for n, test in enumerate(tests, 1)])


def rate_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad; nulls are skipped); other columns are ignored.
    Adds to :func:`text_statistics` ``base_failed``, ``rule`` (the learned rule
    that rejects the document, else null) and ``kept``.  Without usable labels
    only the base rule rejects.  Learning reads at most ``max_labelled``
    documents, chosen by hashed id.
    """
    rated = stored(text_statistics(docs), "text_statistics").withColumn("base_failed", base_failed())
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = known.count() / max_labelled  # so that about the wanted number is left before the exact limit
    sample = (
        rated.where("not base_failed")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= (1 << 20) / max(share, 1))
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .select("quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()])
    )
    rules = learn_rules([({m: row[m] for m in MEASURES}, row["quality"] == 0) for row in sample.collect()])
    return rated.withColumn("rule", F.when(~F.col("base_failed"), rejecting_rule(rules))).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
