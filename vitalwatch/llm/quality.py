"""Quality rules: text statistics and a decision list learned from labelled documents.

The list is grown by sequential covering: a rule is a conjunction of
thresholds on statistics, extended while that makes it purer, then pruned on
documents kept aside; the documents it covers leave before the next rule is
grown. Learning reads only counts per statistic and bin, which Spark sums
over all labelled documents. The result is one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.native import BLANKS, let, window_hashes, words_of
from vitalwatch.llm.tables import written

SYMBOLS = "#*$%&|<>"
#: Words in a window that must not recur, and the statistics that rules may test.
REPEAT_WINDOW = 5
RATES = ("word_length", "symbol_rate", "duplicate_line_rate", "repeat_rate", "distinct_rate", "word_count", "words_a_line")


def _repeated(words: Column) -> Column:
    """Words that lie in a window found twice or more in the text, first included."""

    def covered(runs: Column) -> Column:
        sorted_runs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            sorted_runs,
            lambda s: F.filter(
                s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            ),
        )
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(-REPEAT_WINDOW).alias("at"), F.lit(0).cast("long").alias("n"))
        step = lambda acc, i: F.struct(i.alias("at"), (acc["n"] + F.least(F.lit(REPEAT_WINDOW), i - acc["at"])).alias("n"))
        return F.aggregate(places, start, step, lambda acc: acc["n"])

    return let(
        window_hashes(words, REPEAT_WINDOW),
        lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(F.lit(0).cast("long")),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_distinct_words, n_lines) of every row.

    Whole texts count, in code points; null counts as empty, all zeros. Other
    columns are not read. n_dup_lines counts lines with a word that equal an
    earlier line; n_repeat_words the words in five-word windows that occur twice.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    figures = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
    )
    counted = docs.select(
        F.col("doc_id").cast("long"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("line"),
        let(words_of(text), figures).alias("word"),
    )
    return counted.select(
        "doc_id",
        "word.n_words",
        "word_chars",
        "n_symbols",
        (F.col("line.n") - F.col("line.kinds")).cast("long").alias("n_dup_lines"),
        "word.n_repeat_words",
        "word.n_distinct_words",
        F.col("line.n").cast("long").alias("n_lines"),
    )


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    columns = (
        F.col("word_chars") / words,
        F.col("n_symbols") / words,
        F.col("n_dup_lines") / lines,
        F.col("n_repeat_words") / words,
        F.col("n_distinct_words") / words,
        F.col("n_words").cast("double"),
        F.col("n_words") / lines,
    )
    return dict(zip(RATES, columns, strict=True))


@dataclass(frozen=True)
class Test:
    """``rate`` above ``limit``, or at most that."""

    rate: str
    above: bool
    limit: float

    def column(self, rates: dict[str, Column]) -> Column:
        return rates[self.rate] > self.limit if self.above else rates[self.rate] <= self.limit

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Test, ...]


def _holds(rule: Rule) -> Column:
    rates = {name: F.col(name) for name in RATES}
    out = F.lit(True)
    for test in rule:
        out = out & test.column(rates)
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most_tests: int, least_covered: int) -> Rule:
    """Add the test with the largest information gain until the rule covers hardly any good document."""
    rule: Rule = ()
    for _ in range(most_tests):
        pairs = [F.struct(F.lit(r).alias("rate"), F.col(f"{r}_bin").alias("bin")) for r in RATES]
        counts = rows.where(_holds(rule)).select("bad", F.explode(F.array(*pairs)).alias("p"))
        counts = counts.groupBy("p.rate", "p.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        bad_all = sum(c.bad for c in counts if c.rate == RATES[0])
        n_all = sum(c.n for c in counts if c.rate == RATES[0])
        if not bad_all or bad_all > 0.98 * n_all:
            break
        best, choice = 0.0, None
        for rate in RATES:
            bins = {c.bin: (c.bad, c.n) for c in counts if c.rate == rate}
            bad = n = 0
            for k, limit in enumerate(cuts[rate]):
                bad, n = bad + bins.get(k, (0, 0))[0], n + bins.get(k, (0, 0))[1]
                for above, b, m in ((False, bad, n), (True, bad_all - bad, n_all - n)):
                    if b >= least_covered:
                        gain = b * (math.log2(b / m) - math.log2(bad_all / n_all))
                        if gain > best + 1e-9:
                            best, choice = gain, Test(rate, above, limit)
        if choice is None:
            break
        rule += (choice,)
    return rule


def _pruned(rows: DataFrame, rule: Rule, least_purity: float) -> Rule:
    """The shortest start of the rule that is best on documents kept aside; nothing if none is pure enough."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = [x for s in starts for x in (F.sum(F.when(_holds(s), F.col("bad"))), F.count(F.when(_holds(s), 1)))]
    row = rows.agg(*sums).first()
    scored = [((row[2 * k] or 0), row[2 * k + 1], s) for k, s in enumerate(starts)]
    pure = [(2 * bad - n, -len(s), s) for bad, n, s in scored if n and bad >= least_purity * n]
    return max(pure, key=lambda x: x[:2])[2] if pure else ()


def learn_rules(
    statistics: DataFrame, labels: DataFrame, most_rules: int = 8, most_tests: int = 3, least_covered: int = 5, least_purity: float = 0.8
) -> list[Rule]:
    """Ordered rules that tell documents labelled quality 0 from those labelled 1.

    All labelled documents count; a third of them, by a hash of doc_id, only
    prunes. Labels that are null, and documents without one, are left out. No
    labels, or labels of one kind, give no rules.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    rows = statistics.join(known, "doc_id").select("doc_id", (1 - F.col("quality")).alias("bad"), *[c.alias(n) for n, c in _rates().items()])
    rows = written(rows, "labelled")
    shares = [k / 32 for k in range(1, 32)]
    found = rows.agg(*[F.percentile_approx(r, shares, 10_000).alias(r) for r in RATES]).first()
    if found[0] is None:
        return []
    cuts = {r: sorted(set(found[r])) for r in RATES}
    below = lambda rate: F.size(F.filter(F.lit(cuts[rate]), lambda c: c < F.col(rate)))
    bins = {f"{r}_bin": below(r) for r in RATES}
    rows = written(rows.withColumns(bins | {"aside": F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0}), "binned")
    rules: list[Rule] = []
    for _ in range(most_rules):
        rule = _grow(rows.where(~F.col("aside")), cuts, most_tests, least_covered)
        rule = _pruned(rows.where("aside"), rule, least_purity) if rule else ()
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~_holds(rule))
    return rules


def verdict(rules: list[Rule], name: bool = False) -> Column:
    """Whether the list keeps a document, or with ``name`` the text of the rule that rejects it, else null."""
    rates, out = _rates(), None
    for rule in rules:
        holds = rule[0].column(rates)
        for test in rule[1:]:
            holds = holds & test.column(rates)
        value = F.lit(" and ".join(map(str, rule)) if name else False)
        out = F.when(holds, value) if out is None else out.when(holds, value)
    rest = F.lit(None).cast("string") if name else F.lit(True)
    return rest if out is None else out.otherwise(rest)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, base_failed, kept and the rule that rejected it, by rules learned from ``labels`` (doc_id, quality).

    Null texts have no words and fail. Rows that repeat a doc_id are judged each
    for itself, and an empty table gives no rows.
    """
    statistics = written(text_statistics(docs), "statistics")
    rules = learn_rules(statistics, labels)
    return statistics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & verdict(rules)).alias("kept"),
        verdict(rules, name=True).alias("rule"),
    )
