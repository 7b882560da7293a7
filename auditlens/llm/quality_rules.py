"""Quality rules learned as a decision list.

Text statistics are computed with column functions. Labelled documents are
counted by the intervals that their statistics fall into, and sequential
covering learns from these counts: grow a conjunction of thresholds on one part
of the documents, prune it on the other, keep it if it is precise, remove what
it covers, repeat. The rules become one ordered ``CASE`` expression, which reads
as the list of reasons for which a document goes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.common import WORD, let, materialize, words

SYMBOLS = r"[#*$%&|<>]+"
BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: Quantiles of each class's statistics that serve as thresholds.
QUANTILES = [0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0]


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that the text holds twice or more.

    ``width`` is a power of two: hashes of neighbouring runs are joined until
    they span a window. Sorting the window hashes brings equal ones together.
    """

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    step = 1
    while step < width:
        hashes, step = joined(hashes, step), step * 2

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(windows: Column) -> Column:
        places = F.sort_array(F.zip_with(windows, F.sequence(F.lit(1), F.size(windows)), lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        equal = let(
            places,
            lambda p: F.zip_with(
                p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))
            ),
        )
        return let(F.sort_array(F.array_distinct(F.flatten(equal))), covered)

    full = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))))
    return let(full, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeats(w))).cast("long")


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules build on; all are 0 for a null or blank text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(whole, pattern, ""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    return (
        df.withColumn("_words", words(whole))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": without(BLANKS).cast("long"),
                "n_symbols": (F.length(whole) - without(SYMBOLS)).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }
        )
        .drop("_words")
    )


def ratios() -> dict[str, Column]:
    """The length-free statistics that rules put thresholds on."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "repeated_share": per_word("n_repeat_words"),
        "repeated_lines_per_word": per_word("n_dup_lines"),
        "chars_per_word": per_word("word_chars"),
    }


@dataclass(frozen=True)
class Threshold:
    name: str
    above: bool
    value: float

    def column(self) -> Column:
        return ratios()[self.name] >= self.value if self.above else ratios()[self.name] < self.value


Rule = tuple[Threshold, ...]


def labelled_counts(df: DataFrame, label: str, key: str) -> tuple[list[tuple], dict[str, list[float]]]:
    """Documents by part, label and interval of each ratio, and the thresholds between the intervals.

    The number of rows is bounded by the thresholds, not by the documents: four
    ratios of at most 2 x 7 thresholds each.
    """
    names = list(ratios())
    known = df.where(F.col(label).isNotNull()).select(F.col(label).cast("int").alias("_good"), key, *[c.alias(n) for n, c in ratios().items()])
    found = known.groupBy("_good").agg(*[F.percentile_approx(n, QUANTILES, 10000).alias(n) for n in names]).collect()
    cuts = {n: sorted({float(x) for row in found for x in row[n]}) for n in names}
    step = lambda n: sum((F.when(F.col(n) >= cut, 1).otherwise(0) for cut in cuts[n]), F.lit(0))
    part = F.pmod(F.xxhash64(key), F.lit(3)) == 0
    cells = known.groupBy(part.alias("_prune"), "_good", *[step(n).alias(n) for n in names]).count()
    return [tuple(row) for row in cells.collect()], cuts


def learn_rules(cells: list[tuple], cuts: dict[str, list[float]], precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Sequential covering over counted cells (prune, good, interval of each ratio..., count).

    A rule describes documents to reject. It grows by the threshold with the
    largest information gain until it covers no good document or nothing gains,
    loses its last thresholds while that does not hurt on the pruning part, and
    stays if at least ``precision`` of what it covers in each part is bad.
    """
    names = list(cuts)
    tests = [(at, above, k) for at, n in enumerate(names) for k in range(1, len(cuts[n]) + 1) for above in (True, False)]
    holds = lambda cell, test: (cell[2 + test[0]] >= test[2]) == test[1]

    def split(rows: list[tuple]) -> tuple[int, int]:
        return sum(r[-1] for r in rows if not r[1]), sum(r[-1] for r in rows if r[1])

    def worth(rows: list[tuple]) -> float:
        bad, good = split(rows)
        return (bad - good) / (bad + good) if bad + good else -1.0

    rules: list[Rule] = []
    left = cells
    while len(rules) < most:
        growing, pruning = [r for r in left if not r[0]], [r for r in left if r[0]]
        rule: list[tuple] = []
        covered = growing
        while True:
            bad, good = split(covered)
            if not bad or not good:
                break
            gains = []
            for test in tests:
                b, g = split([r for r in covered if holds(r, test)])
                if b:
                    gains.append((b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))), -test[0], test))
            gain, _, test = max(gains)
            if gain <= 1e-9:
                break
            rule.append(test)
            covered = [r for r in covered if holds(r, test)]
        judged = lambda tests_: [r for r in pruning if all(holds(r, t) for t in tests_)]
        while len(rule) > 1 and worth(judged(rule[:-1])) >= worth(judged(rule)):
            rule.pop()
        gone = [r for r in left if all(holds(r, t) for t in rule)]
        parts = [split([r for r in gone if r[0] == part]) for part in (False, True)]
        if not rule or any(bad < precision * (bad + good) for bad, good in parts) or not parts[0][0]:
            break
        rules.append(tuple(Threshold(names[at], above, cuts[names[at]][k - 1]) for at, above, k in rule))
        left = [r for r in left if not all(holds(r, t) for t in rule)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        matches = F.lit(True)
        for threshold in rule:
            matches = matches & threshold.column()
        found = F.when(matches, F.lit(number)).otherwise(found)
    return found


def apply_quality_rules(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rejected_by`` (rule number) and ``kept``.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad); null labels are left
    out, and of a key's labels the lowest counts. Documents that fail the base
    test (under 20 words, or over 30% of the words repeated) are neither learned
    from nor kept. Without labels of both kinds there are no rules, and the base
    test alone decides.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stated = materialize(text_statistics(df.select(key, text), text).select(key, *counts, failed.alias("base_failed")))
    one_label = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    cells, cuts = labelled_counts(stated.where(~F.col("base_failed")).join(one_label, key), "_label", key)
    rules = learn_rules(cells, cuts) if cuts else []
    return stated.withColumn("rejected_by", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
