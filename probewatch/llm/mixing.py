"""Weighted source mixing, implemented entirely with Spark SQL expressions.

A source's sampling rate is its target size divided by its actual size. Each of its documents is
emitted floor(rate) times, plus once more with probability equal to the fractional part of the rate.
Sampling uses a hash of the document, so it is deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from probewatch.llm.support.frames import AliasedInput, or_empty
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import number_rows
from probewatch.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_RANGE = 2**53


@dataclass(frozen=True)
class MixBudget:
    """Size limits and sampling seed for a source mix.

    Attributes:
        share: Target word count, as a multiple of the corpus word count.
        max_repeats: Maximum sampling rate for any source. A capped source's shortfall is
            redistributed among the other sources by weight.
        seed: Sampling seed. Changing it produces a different sample with the same targets.
    """

    share: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, null last."""
    sources = documents.select(
        col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    ranked = number_rows(materialize(sources), "rank", ["unnamed", "source"])
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[index].alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add the word count `size`, the per-source `source_size` and `target`, and `copies` to emit.

    `weights` has `source` and `weight` columns; multiple rows for a source are summed. A source
    with no positive weight or no words gets a target of 0 and no copies. A null source is treated
    as a regular source, and null text has size 0. Rows with the same id, source and text get the
    same sampling decision. Empty input produces an empty plan.
    """
    aliased = AliasedInput(documents, "doc_id", "source", "text")
    doc_sizes = aliased.rows.withColumns(
        {
            "size": regexp_count(or_empty("text"), lit(_WORD_PATTERN)).cast("bigint"),
            "draw": xxhash64(lit(budget.seed), "doc_id", "source", "text"),
        }
    ).drop("text")
    uniform_draw = pmod("draw", lit(_DRAW_RANGE)) / _DRAW_RANGE
    base_copies = floor("rate")
    return aliased.restore(
        skew_safe_join(
            doc_sizes, _compute_sampling_rates(doc_sizes, weights, budget), ["source"]
        ),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=base_copies + (uniform_draw < col("rate") - base_copies).cast("bigint"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Emit the number of copies of each row given by `plan_mix`, with a 0-based `copy` index."""
    aliased = AliasedInput(documents, "doc_id", "source", "text")
    plan = plan_mix(aliased.rows, weights, budget)
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return aliased.restore(plan, copy=explode(copy_indices))


def _compute_sampling_rates(
    doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute `source_size`, `target` and `rate` for each `source`."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        skew_safe_join(source_sizes, source_weights, ["source"], "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * float(budget.max_repeats),
            }
        )
    )
    target = _capped_target(sources, budget.share)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _capped_target(sources: DataFrame, budget_ratio: float) -> Column:
    """Compute each source's capped target word count by water-filling.

    The level (words per unit of weight) is raised until the shortfall of the capped sources has
    been redistributed among the uncapped ones.
    """
    weight = col("weight")
    cap = col("cap")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_ratio * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, weight * level)
        level = next_level
