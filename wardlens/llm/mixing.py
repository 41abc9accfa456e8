"""Mixing sources to target weights by weighted fair queueing, in SQL functions only.

Each source is a queue of its documents, shuffled anew for every pass. A document's virtual finish
time is the size of the queue up to and including it, divided by the source's target. Sorted by
that time, every stretch of the stream holds the sources in proportion to their targets, and the
stream is cut where the budget is spent. Both running sums are taken over range partitions, so no
source is gathered in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wardlens.functions.expressions import lookup_by_index
from wardlens.llm.columns import text_or_empty, split_words
from wardlens.llm.groups import row_key, lookup_rows_by_key
from wardlens.llm.ordering import sort_by_uniform_range
from wardlens.operators.ranking import running_totals
from wardlens.runtime import broadcast_if_small, checkpoint


@dataclass(frozen=True)
class MixResult:
    """The outcome of :func:`mix_sources`.

    ``stream`` has one row per use of a document: ``doc_id``, ``source``, ``size``, ``epoch``,
    ``finish_time`` and ``offset``, the total size of all that comes before it.
    """

    docs: DataFrame
    sized: DataFrame
    stream: DataFrame
    budget: float

    def usage(self) -> DataFrame:
        """Per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``.

        ``taken`` is the size that the mix takes of the document, repeats counted.
        """
        taken = self.stream.groupBy("serial").agg(F.sum("size").alias("taken"))
        return self.sized.join(taken, "serial", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "queue.source",
        )

    def documents(self, offset_column: str | None = None) -> DataFrame:
        """The input rows, once per use and in the order of the mix, with their offset if named."""
        offset = offset_column or f"_{uuid.uuid4().hex}"
        picks = self.stream.select("row_key", col("offset").alias(offset))
        used = lookup_rows_by_key(self.docs, picks, row_key("text", "source"))
        used = sort_by_uniform_range(used, offset, self.budget)
        return used if offset_column else used.drop(offset)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Mix ``(doc_id, text, source)`` rows by ``(source, weight)``, in whole documents.

    The budget is ``budget_share`` times the size of all documents; ``size`` defaults to the number
    of words. A target stops at ``max_epochs`` times its source's size, and the excess is shared
    among the others by weight. A document is in the mix if its middle lies within the budget.
    Long texts are not cut, so a source can miss its target by about the size of its longest one.

    A null source is a source of its own. A source without a positive weight has target 0; of
    repeated weights the largest counts. Null and empty texts have size 0 and are never used.
    Repeated rows are separate documents, and ``doc_id`` may be null. The order depends on ``seed``
    and the rows' content only; equal finish times go by source. Other columns play no part, and no
    rows give an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and one epoch must be allowed"
        )
    size = (
        F.size(split_words(text_or_empty())) if size is None else greatest(size, lit(0))
    )
    measured = checkpoint(
        docs.select(
            "doc_id",
            row_key("text", "source"),
            _null_safe_source_key(),
            size.cast("long").alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    positive = weights.where((col("weight") > 0) & ~isnan("weight")).groupBy(
        _null_safe_source_key()
    )
    sources = checkpoint(
        measured.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive.agg(F.max("weight").cast("double").alias("weight")),
            "queue",
            "left",
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sized = measured.join(
        broadcast_if_small(_allocate_budget(sources, budget, max_epochs)), "queue"
    )

    shuffled = (
        sized.where("size > 0 AND target > 0")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row_key"))
    )
    timed = running_totals(
        shuffled, ["queue"], ["epoch", "draw", "row_key", "serial"], ["size"]
    )
    uses = ["doc_id", "row_key", "serial", "size", "epoch"]
    finish_time = (col("size_before") + col("size")) / col("target")
    timed = timed.select(*uses, "queue.source", finish_time.alias("finish_time"))
    stream = (
        running_totals(timed, [], ["finish_time", "source"], ["size"])
        .where(col("size_before") + col("size") / 2 <= budget)
        .select(*timed.columns, col("size_before").alias("offset"))
    )
    return MixResult(docs, sized, stream, budget)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in turn: by code point, the null source last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = running_totals(
        sources.withColumn("n", lit(1)), [], ["unnamed", "source"], ["n"]
    )
    weight = lookup_by_index(
        cycle, (col("n_before") % len(cycle)).cast("int"), "double"
    )
    return ranked.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """The source inside a struct, where null joins with null."""
    return struct("source").alias("queue")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Share the budget by weight, with no source above its ceiling.

    Sources reach their ceilings in the order of ceiling per weight. Supposing that just the first
    few do gives the rest a share per weight; the largest of these shares is the true one.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    sources = sources.withColumn("ceiling", col("source_size") * max_epochs)
    weighted = sources.where(weight.isNotNull()).withColumn("full_at", ceiling / weight)
    ranked = running_totals(weighted, [], ["full_at", "queue"], ["ceiling", "weight"])
    weight_left = greatest(col("weight_total") - col("weight_before"), weight)
    share = (
        ranked.agg(F.max((budget - col("ceiling_before")) / weight_left)).first()[0]
        or 0.0
    )
    target = least(ceiling.cast("double"), coalesce(weight * share, lit(0.0)))
    return sources.select("queue", "source_size", target.alias("target"))
