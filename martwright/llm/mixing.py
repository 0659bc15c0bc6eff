"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.names import column
from martwright.llm.frames import (
    deterministic_uniform,
    join_lookup,
    pack_columns,
    unpack_columns,
)
from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.operators.ordering import with_row_numbers
from martwright.session import checkpoint, checkpoint_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Prepended to source names to reserve the empty key for the null source.
_NAMED_SOURCE_PREFIX = "="


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    most_repeats: int = 3,
    seed: int = 0,
    trials: int = 32,
    keep_unused: bool = False,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents so that each source reaches its target share of the mix.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each target is
    capped at ``most_repeats`` times the source size, and the excess is redistributed by weight.
    With a sampling rate of target / size, each document is emitted ``floor(rate)`` times, plus once
    more if a hash of its id and text falls below the rate's fractional part. The output is
    therefore deterministic, and documents are not shuffled when there are few sources.

    Args:
        weights: Either a mapping of source name to weight, where unlisted sources get 0, or a
            sequence that is cycled over the sources in code point order, null last.
        trials: Number of seeds to try per source; the one closest to the target is used. With a
            single trial, a source with few documents can miss its target by a wide margin.
        keep_unused: Also return each unsampled document once, with a null ``copy_no``.
        size: Document size expression, such as a token count column. Defaults to the word count.

    Returns:
        The documents with ``size``, their source's ``source_size`` and ``target``, and a 1-based
        ``copy_no``. Null is treated as a regular source. Null or empty text has size 0, and sources
        of size 0 are excluded. Duplicate rows each count and get the same sampling decision; rows
        with a null id are sampled by text alone. Texts are never truncated. Empty input returns no
        rows.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or min(most_repeats, trials) < 1:
        raise ValueError(
            "Need weights and a share of at least 0, and a repeat and a trial"
        )
    text = column(text_column)
    source = column(source_column).cast("string")
    packed = pack_columns(
        docs,
        source=coalesce(concat(lit(_NAMED_SOURCE_PREFIX), source), lit("")),
        size=word_count(text) if size is None else coalesce(size, lit(0)),
        identity=xxhash64(column(id_column), text),
    )
    doc_sizes = checkpoint(packed.drop("row"))
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sources, metrics = checkpoint_with_metrics(
        sources, corpus=F.sum("source_size"), size=total_bytes(sources.schema)
    )
    max_target = (col("source_size") * most_repeats).cast("double")
    size_per_weight = _solve_size_per_weight(
        sources, max_target, share * (metrics["corpus"] or 0)
    )
    target = least(col("weight") * size_per_weight, max_target)
    targets = sources.select("source", "source_size", target.alias("target"))

    rate = zeroifnull(try_divide("target", "source_size"))
    has_extra_copy = (
        deterministic_uniform(seed, col("identity"), col("trial")) < rate % 1
    )
    copies = floor(rate).cast("int") + has_extra_copy.cast("int")
    target_error = F.abs(F.sum(col("size") * copies) - col("target")).alias("miss")
    best_trials = (
        LargeJoinSide(doc_sizes, ["source"])
        .join(targets, size=metrics["size"])
        .withColumn("trial", explode(sequence(lit(1), lit(trials))))
        .groupBy(*targets.columns, "trial")
        .agg(target_error)
        .groupBy(*targets.columns)
        .agg(F.min(struct("miss", "trial"))["trial"].alias("trial"))
    )
    explode_fn = explode_outer if keep_unused else explode
    mixed = join_lookup(packed, ["source"], best_trials, "inner").withColumn(
        "copy_no", explode_fn(when(copies > 0, sequence(lit(1), copies)))
    )
    return unpack_columns(
        mixed, {n: col(n) for n in ("size", "source_size", "target", "copy_no")}
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        names = lit(
            ["" if name is None else _NAMED_SOURCE_PREFIX + name for name in weights]
        )
        weight_map = map_from_arrays(
            names, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", zeroifnull(try_element_at(weight_map, source))
        )
    weight_index = ((col("row_no") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    numbered = with_row_numbers(sources, [source == "", source])
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_size_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Find the size per unit of weight at which the capped targets sum to the budget.

    Uses water-filling: each iteration fixes the capped sources and redistributes the remaining
    budget, so the estimate only increases.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_target
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return size_per_weight
        size_per_weight = (budget - capped_size) / uncapped_weight
