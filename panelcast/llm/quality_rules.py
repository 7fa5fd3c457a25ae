"""Quality rules: a decision list learned by sequential covering.

Each text is reduced to a few counts.  From texts labelled good or bad, rules of
the form "share of symbols > 0.12 and words per line > 40" are grown one after the
other: a rule takes the threshold that gains most on the growing part of the
labels, then the next, until it covers no good text; it is pruned to the length
that does best on the other part; the rows that it covers are set aside, and the
next rule is grown on the rest.  The list becomes one ordered Spark conditional.

Only histograms (features x thresholds) reach the driver while learning, so all
labelled rows take part whatever their number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import free_name
from panelcast.session import Scratch

WHITE = b" \t\n\v\f\r"
NOT_A_WORD_CHAR = WHITE + bytes(range(0x80, 0xC0))  # also UTF-8 continuation bytes: what is left counts code points
SYMBOLS = b"#*$%&|<>"
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct")
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words lying in a run of ``window`` words that the text has twice or more."""
    n = len(words)
    if n <= window:
        return 0
    run = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < window:  # hashes of runs of 2, 4, 8 words from those of half the length
        run = run[:-width] * np.uint64(factor) + run[width:]
        factor, width = factor * factor % 2**64, 2 * width
    ordered = np.sort(run)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(run, twice))
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    edge[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_A_WORD_CHAR)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text.translate(None, NOT_UPPER)),
        len(set(words)),
    )


@F.arrow_udf(COUNTS_TYPE)
def text_counts(texts: pa.Array) -> pa.Array:
    rows = np.array([count_text(t) for t in texts.cast(pa.binary()).to_pylist()], np.int64)
    return pa.StructArray.from_arrays(list(rows.reshape(-1, len(COUNTS)).T), list(COUNTS))


def features(counts: Column) -> dict[str, Column]:
    """What rules may test: sizes, and shares that do not depend on a text's length."""
    c = {k: counts[k] for k in COUNTS}
    share = lambda a, b: F.coalesce(F.try_divide(c[a], c[b]), F.lit(0.0))
    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "upper_per_char": share("n_upper", "word_chars"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
        "words": c["n_words"].cast("double"),
    }


def base_failed(counts: Column) -> Column:
    """The fixed floor under the learned rules: too short, or mostly repeated."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


@dataclass(frozen=True)
class Limit:
    feature: str
    above: bool
    threshold: float

    def on(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Limit, ...]


def holds(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(Column.__and__, (test.on(values) for test in rule), F.lit(True))


def first_rule(rules: list[Rule], values: dict[str, Column]) -> Column:
    """Number (from 1) of the first rule that a row meets, null if it meets none."""
    decided = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        decided = F.when(holds(rules[number - 1], values), F.lit(number)).otherwise(decided)
    return decided


def _tally(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[np.ndarray, dict[Limit, np.ndarray]]:
    """Rows in all, and rows within every limit, as [[good, bad] for growing, [good, bad] for pruning]."""
    cells = [
        F.struct(F.lit(name).alias("feature"), F.size(F.filter(F.array(*map(F.lit, at)), lambda cut: cut < F.col(name))).alias("bin"))
        for name, at in cuts.items()
    ]
    counted = rows.select("_bad", "_prune", F.explode(F.array(*cells)).alias("cell")).groupBy("cell", "_prune", "_bad").count().collect()
    table = {name: np.zeros((len(at) + 1, 2, 2)) for name, at in cuts.items()}
    for r in counted:
        table[r["cell"]["feature"]][r["cell"]["bin"], int(r["_prune"]), int(r["_bad"])] += r["count"]
    found, total = {}, np.zeros((2, 2))
    for name, at in cuts.items():
        below = np.cumsum(table[name], axis=0)
        total = below[-1]
        for i, cut in enumerate(at):
            found[Limit(name, False, cut)] = below[i]
            found[Limit(name, True, cut)] = total - below[i]
    return total, found


def learn_rules(labelled: DataFrame, names: list[str], max_rules: int = 12, max_tests: int = 4, n_cuts: int = 40, min_precision: float = 0.9) -> list[Rule]:
    """Rules that single out the rows whose boolean ``_bad`` is true.

    ``labelled`` has the feature columns ``names``, ``_bad`` and ``_prune`` (true for
    the rows that only judge a rule's length).  A rule is kept if at least
    ``min_precision`` of the pruning rows that it covers are bad.  Without rows of
    both kinds the list is empty.
    """
    steps = [i / (n_cuts + 1) for i in range(1, n_cuts + 1)]
    at = labelled.groupBy("_bad").agg(*(F.percentile_approx(n, F.array(*map(F.lit, steps)), F.lit(1000)).alias(n) for n in names)).collect()
    if len(at) < 2:
        return []
    seen = {n: sorted({v for row in at for v in row[n]}) for n in names}
    cuts = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in seen.items() if len(v) > 1}
    if not cuts:
        return []
    values = {n: F.col(n) for n in names}
    rules: list[Rule] = []
    rest = labelled
    while len(rules) < max_rules:
        rule, covered, lengths = (), rest, []
        while len(rule) < max_tests:
            total, tests = _tally(covered, cuts)
            good, bad = total[0]
            if not bad or rule and not good:
                break
            purity = math.log2((bad + 1) / (good + bad + 2))
            gain = {t: n[0][1] * (math.log2((n[0][1] + 1) / (n[0].sum() + 2)) - purity) for t, n in tests.items() if n[0][1]}
            best = max(gain, key=lambda t: (gain[t], t.feature, t.above, -t.threshold), default=None)
            if best is None or gain[best] <= 0:
                break
            rule += (best,)
            lengths.append(tests[best][1])
            covered = covered.filter(best.on(values))
        # Prune: the shortest of the lengths with the best (bad - good) / (bad + good) on rows not grown on.
        worth = [(b - g) / (b + g) if b + g else -1.0 for g, b in lengths]
        if not worth:
            break
        keep = worth.index(max(worth))
        good, bad = lengths[keep]
        if not bad or bad / (good + bad) < min_precision:
            break
        rules.append(rule[: keep + 1])
        rest = rest.filter(~holds(rules[-1], values))
    return rules


def learn_from_labels(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from the rows of ``counted`` (doc_id, counts) that ``labels`` (doc_id, quality) marks.

    Rows that the fixed floor rejects, and null labels, take no part; of several
    labels for one id the lowest holds.
    """
    marked = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 0).alias("_bad"))
    values = features(F.col("counts"))
    rows = (
        counted.filter(~base_failed(F.col("counts")))
        .join(marked, "doc_id")
        .select("_bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("_prune"), *(v.alias(k) for k, v in values.items()))
    )
    scratch = Scratch(counted.sparkSession, "quality_labels")
    table = scratch.keep(rows)
    rules = learn_rules(table, list(values))
    scratch.drop(table)
    return rules


def judge(counted: DataFrame, rules: list[Rule], counts: str = "counts") -> DataFrame:
    """Add ``base_failed``, ``rule`` (the rule that rejects the row, or null) and ``kept``."""
    failed, rule = base_failed(F.col(counts)), first_rule(rules, features(F.col(counts)))
    return counted.withColumns({"base_failed": failed, "rule": rule, "kept": ~failed & rule.isNull()})


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the floor, and the verdict.

    A null or empty text has no words and fails.  Repeated rows are judged alike,
    an empty table gives an empty result, and extra columns are ignored.
    """
    counted = Scratch(docs.sparkSession, "quality_counts").keep(docs.select("doc_id", text_counts("text").alias("counts")))
    judged = judge(counted, learn_from_labels(counted, labels))
    return judged.select("doc_id", *(F.col("counts")[c].alias(c) for c in COUNTS[:5]), "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the floor and every learned rule.

    The counts are taken twice, once to learn and once to filter, so that no text is shuffled.
    """
    scratch = Scratch(docs.sparkSession, "quality_counts")
    counted = scratch.keep(docs.select("doc_id", text_counts("text").alias("counts")))
    rules = learn_from_labels(counted, labels)
    scratch.drop(counted)
    counts = free_name(docs, "counts")
    failed, rule = base_failed(F.col(counts)), first_rule(rules, features(F.col(counts)))
    return docs.withColumn(counts, text_counts("text")).filter(~failed & rule.isNull()).select(*docs.columns)
