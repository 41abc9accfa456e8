"""Quality rules with cutoffs that provably reject few good documents, in SQL functions only.

The rules tighten together along a ladder that is fixed before any label is seen, so all labelled
documents are a holdout for it. Per stratum, each rung is tested with the exact binomial
distribution against "it rejects too many good documents" (Angelopoulos et al., "Learn then
Test"). The error probability is split evenly among the strata (Bonferroni). Within a stratum the
rungs are tested in a fixed sequence, from lenient to strict, which needs no further correction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.columns import WORD_PATTERN, let, text_or_empty, split_words
from wardlens.runtime import BROADCAST_ROWS, broadcast_if_small, checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
N_CUTOFF_LEVELS = 24
FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``measure``, SQL over the text signals, is above the cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """The cutoff at each rung, falling by equal factors."""
        factor = (self.strict / self.lenient) ** (1 / (N_CUTOFF_LEVELS - 1))
        return lit([self.lenient * factor**rung for rung in range(N_CUTOFF_LEVELS)])


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols / n_words", 4.0, 0.05),
    QualityRule("long_words", "word_chars / n_words", 40.0, 8.0),
    QualityRule("short_words", "n_words / word_chars", 0.9, 0.33),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.95, 0.3),
    QualityRule("capitals", "n_capitals / word_chars", 0.95, 0.3),
)


@dataclass(frozen=True)
class QualityFilter:
    """Rules with the cutoffs that :func:`calibrate` certified.

    ``certificates`` has one row per certified stratum: its ``rung``, the ``cutoffs`` by rule, the
    holdout counts and the test's ``p_value``. Other strata are judged by the base rules alone.
    """

    certificates: DataFrame
    strata: tuple[str, ...]
    rules: tuple[QualityRule, ...]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, the text signals, ``base_failed``, ``broken_rule`` and ``kept``.

        A null text is empty and fails the base rules. Rows are judged one by one, so repeated rows
        get the same verdict. A measure equal to its cutoff passes. A text of any length is measured
        whole. Other columns are ignored, and no rows give no rows.
        """
        judged = self._judged(docs, col("doc_id"))
        return judged.withColumnRenamed("carried", "doc_id")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that :meth:`judge` keeps, with all their columns as they are."""
        return self._judged(docs, struct("*")).where("kept").select("carried.*")

    def _judged(self, docs: DataFrame, carried: Column) -> DataFrame:
        cutoffs = broadcast_if_small(self.certificates.select("stratum", "cutoffs"))
        broken = (
            when(expr(rule.measure) > col("cutoffs")[rule.name], rule.name)
            for rule in self.rules
        )
        return (
            _compute_signals(docs, self.strata, carried.alias("carried"))
            .join(cutoffs, "stratum", "left")
            .withColumn("broken_rule", when(~col("base_failed"), coalesce(*broken)))
            .withColumn("kept", ~col("base_failed") & isnull("broken_rule"))
            .drop("stratum", "cutoffs")
        )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> QualityFilter:
    """Choose cutoffs from ``(doc_id, quality)`` labels, where 1 is good and 0 is bad.

    If the labelled documents are a random sample then, except with ``error_probability``, the
    rules together reject at most ``max_false_rejection`` of the good documents that pass the base
    rules, in all strata at once. Of the certified rungs, the one with the fewest mistakes on the
    labels is chosen, and of equals the most lenient; the allowance is not spent for its own sake.

    A stratum with too few labels gets no cutoffs. Null is a stratum of its own. Null labels and
    labels without a document are ignored; a document with both labels is good, and a repeated row
    is one observation. Without documents or labels, only the base rules apply.
    """
    if not (0 < max_false_rejection <= 0.5 and 0 < error_probability < 1):
        raise ValueError(
            "Need 0 < max_false_rejection <= 0.5 and 0 < error_probability < 1"
        )
    ladder = checkpoint(_count_rejections(_build_holdout(docs, labels, strata), rules))
    n_strata = max(ladder.count() // N_CUTOFF_LEVELS, 1)
    # Rejections grow along the ladder and so do the p-values: no rung passes after one has failed.
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection)
    mistakes = col("good_rejected") + col("n_bad") - col("bad_rejected")
    cutoffs = (get(rule.cutoffs(), col("rung")).alias(rule.name) for rule in rules)
    certificates = (
        ladder.withColumn("p_value", p_value)
        .where(col("p_value") <= error_probability / n_strata)
        .groupBy("stratum")
        .agg(min_by(struct("*"), struct(mistakes, "rung")).alias("best"))
        .select("best.*")
        .withColumn("cutoffs", struct(*cutoffs))
    )
    return QualityFilter(certificates, tuple(strata), tuple(rules))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials, for ``p`` up to one half.

    The exact terms are summed by their ratios, over the range outside which they add up to less
    than 1e-25. So a billion trials need some hundred thousand terms and no factorial.
    """
    reach = 12 * sqrt(n * p * (1 - p)) + 40
    counts = sequence(
        greatest(floor(n * p - reach), lit(0)),
        least(ceil(n * p + reach), n.cast("long")),
    )

    def add(sums: Column, count: Column) -> Column:
        term, at_most, total = sums[0], sums[1], sums[2]
        following = term * (n - count) / (count + 1) * (p / (1 - p))
        return array(
            following, at_most + when(count <= k, term).otherwise(0.0), total + term
        )

    return aggregate(counts, lit([1.0, 0.0, 0.0]), add, lambda sums: sums[1] / sums[2])


def text_signals(text: Column) -> Column:
    """The counts that rules can use, as several columns of one ``select``.

    ``word_chars`` are the code points in words. ``n_lines`` are the lines with a word, and
    ``n_dup_lines`` those of them that equal an earlier line. ``n_repeat_words`` are the words
    inside any window of eight words that the text holds more than once; windows are compared by
    64-bit hashes.
    """

    def signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Behind a generator the text is split once; a later filter cannot copy these expressions.
    return inline(zip_with(array(split_words(text)), array(lines), signals))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window, from those of its two halves: three steps for eight words."""

    def doubled(halves: Column, width: int) -> Column:
        def joined(first: Column, at: Column) -> Column:
            return xxhash64(first, get(halves, at + width))

        return transform(halves, joined)

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(doubled, width=1 << step))
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW + 1)


def _count_repeated_words(words: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        # The first start has no predecessor, and least() skips that null.
        added = transform(
            repeats,
            lambda at, place: least(at - get(repeats, place - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    def count(found: Column) -> Column:
        numbered = transform(
            found, lambda w, at: struct(w.alias("window"), at.alias("start"))
        )
        in_repeats = let(let(sort_array(numbered), repeated_starts), covered)
        return when(size(array_distinct(found)) < size(found), in_repeats).otherwise(0)

    return when(
        size(words) > REPEAT_WINDOW, let(_window_hashes(words), count)
    ).otherwise(0)


def _compute_signals(
    docs: DataFrame, strata: Sequence[str], carried: Column
) -> DataFrame:
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    rows = docs.select(
        carried, struct(*strata).alias("stratum"), text_or_empty().alias("text")
    )
    return rows.select(*rows.columns[:2], text_signals(col("text"))).withColumn(
        "base_failed", (n_words < MIN_WORDS) | repetitive
    )


def _build_holdout(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """The signals of the labelled documents that pass the base rules. No others are measured."""
    known = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    known = checkpoint(known.agg((F.max("quality") == 1).alias("good")))
    ids = known.select("doc_id")
    if known.count() <= BROADCAST_ROWS:
        docs = docs.join(broadcast(ids), "doc_id", "left_semi")
    else:
        docs = _bloom_filter_by_ids(docs, ids).join(ids, "doc_id", "left_semi")
    return (
        _compute_signals(docs, strata, col("doc_id"))
        .where("NOT base_failed")
        .join(known, "doc_id")
    )


def _bloom_filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``doc_id`` is not listed, in place, by a Bloom filter of fixed size."""
    draws = [xxhash64(lit(n), col("doc_id").cast("string")) for n in range(3)]
    word = pmod(draws[0], lit(FILTER_WORDS))
    first, second = (
        call_function("shiftleft", expr("1L"), pmod(d, 64)) for d in draws[1:]
    )
    bits = first.bitwiseOR(second)
    words = ids.groupBy(word.alias("word")).agg(bit_or(bits).alias("bits"))
    is_set = (word == words["word"]) & (bits.bitwiseAND(words["bits"]) == bits)
    return docs.join(broadcast(words), is_set, "left_semi")


def _count_rejections(holdout: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Per stratum and rung, how many good and bad documents there are and how many it rejects."""

    def rungs_passed(rule: QualityRule) -> Column:
        return size(
            F.filter(rule.cutoffs(), lambda cutoff: expr(rule.measure) <= cutoff)
        )

    def documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    first_failed = array_min(array(*map(rungs_passed, rules))).alias("first_failed")
    good = col("good")
    rejected = col("first_failed") <= col("rung")
    return (
        holdout.select("doc_id", "stratum", "good", first_failed)
        .distinct()
        .groupBy("stratum", "good", "first_failed")
        .count()
        .withColumn("rung", explode(lit(list(range(N_CUTOFF_LEVELS)))))
        .groupBy("stratum", "rung")
        .agg(
            documents(good).alias("n_good"),
            documents(good & rejected).alias("good_rejected"),
            documents(~good).alias("n_bad"),
            documents(~good & rejected).alias("bad_rejected"),
        )
    )
