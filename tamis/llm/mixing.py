"""Mix data sources by temperature sampling, using only built-in Spark SQL functions.

A source's weight is its token share raised to an exponent and then normalised. An exponent of 1 keeps the natural
distribution and 0 makes it uniform. The exponent is lowered until the mix reaches the target entropy or a source would
exceed the epoch limit, whichever comes first.

Weights are converted to token budgets. Each source's documents are hashed into blocks, the blocks are reshuffled every
epoch, and the source is truncated at its budget. As a result, no document repeats until all others in its source have
been sampled, and no source, however large, is sorted in a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from tamis.functions.names import columns
from tamis.llm.corpus import DOC_KEY, materialize, text_hash, join_results_as_struct
from tamis.operators.joins import join_lookup, join_null_safe
from tamis.operators.windows import WindowAggregation, accumulate, running_sum

_HALVINGS_PER_PASS, _N_PASSES = 4, 5


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the target mixture.

    ``budget_share`` is the output size as a fraction of all input tokens. ``entropy`` is the target entropy of the
    weights as a fraction of the entropy of uniform weights. ``max_epochs`` is the maximum number of passes over any
    source. ``block_tokens`` is the mean block size in tokens.
    """

    budget_share: float = 0.8
    entropy: float = 0.98
    max_epochs: float = 2.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and fit into max_epochs readings of the corpus."
            )
        if not 0 <= self.entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "The entropy lies between 0 and 1, and a block has at least one token."
            )


def build_mix_schedule(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row for each time a document is sampled. ``docs`` must have a ``source`` column; tokens are words.

    The columns are ``doc_id``, ``source``, ``epoch`` (zero-based), ``block``, ``n_tokens``, the source's ``weight``,
    the ``exponent``, and ``position`` (0 to 1). When sorted by ``position``, any contiguous range of the result
    contains the sources in their target proportions. Each source meets its budget to within half a document.

    A null source is treated as a regular source. Null or wordless texts are never sampled, and long texts are never
    truncated. Ids may be null or duplicated; duplicate rows are sampled together, and ``n_tokens`` counts them all. The
    result depends on the seed but not on the partitioning. Other columns are ignored. Empty input returns no rows.
    """
    return _build_schedule(docs, mixture).drop("text_hash")


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``build_mix_schedule``, adding or replacing ``epoch`` and ``position``."""
    joined_docs, schedule_entry = join_results_as_struct(
        docs,
        materialize(
            _build_schedule(docs, mixture).select(
                *DOC_KEY, "source", "epoch", "position"
            )
        ),
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("epoch", "position")
    ]
    return joined_docs.filter(
        schedule_entry.isNotNull() & schedule_entry["source"].eqNullSafe(col("source"))
    ).select(
        *columns(passthrough_cols),
        schedule_entry["epoch"].alias("epoch"),
        schedule_entry["position"].alias("position"),
    )


def compute_source_weights(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to ``sources``, whose ``source_tokens`` must be positive."""
    n_sources, total_tokens, min_tokens = sources.agg(
        count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    share = col("source_tokens") / (total_tokens or 1)
    exponent = (
        _bisect_exponent(sources, share, n_sources, min_tokens / total_tokens, mixture)
        if n_sources > 1
        else 1.0
    )
    weight = F.pow(share, exponent) / lit(
        sources.agg(F.sum(F.pow(share, exponent))).first()[0] or 1.0
    )
    budget = weight * mixture.budget_share * (total_tokens or 0)
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(
    sources: DataFrame,
    share: Column,
    n_sources: int,
    min_share: float,
    mixture: MixtureConfig,
) -> float:
    """Return the smallest exponent that satisfies both the entropy and epoch limits, or 1 if none does.

    Entropy and epoch count both decrease as the exponent increases. The sources are never collected to the driver;
    each Spark pass evaluates all the midpoints that the next few bisection steps could visit.
    """

    def is_within_limits(exponent: float) -> Column:
        raw_weight = F.pow(share, exponent)
        entropy = log(F.sum(raw_weight)) - exponent * F.sum(
            raw_weight * log(share)
        ) / F.sum(raw_weight)
        max_source_epochs = (
            mixture.budget_share * min_share ** (exponent - 1) / F.sum(raw_weight)
        )
        return (entropy <= mixture.entropy * math.log(n_sources) + 1e-12) & (
            max_source_epochs <= mixture.max_epochs
        )

    upper_bound, step_size, n_intervals = 1.0, 1.0, 2**_HALVINGS_PER_PASS
    for _ in range(_N_PASSES):
        step_size /= n_intervals
        candidates = [upper_bound - step_size * step for step in range(1, n_intervals)]
        (valid_flags,) = sources.agg(array(*map(is_within_limits, candidates))).first()
        upper_bound = min(
            (
                candidate
                for candidate, is_valid in zip(candidates, valid_flags)
                if is_valid
            ),
            default=upper_bound,
        )
    return upper_bound


def _build_schedule(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    seed = lit(mixture.seed)
    n_tokens = col("n_tokens")
    budget = col("budget")
    doc_sizes = materialize(
        docs.groupBy(
            col("doc_id").cast("bigint").alias("doc_id"),
            text_hash().alias("text_hash"),
            "source",
        )
        .agg(
            F.sum(regexp_count(col("text").cast("string"), lit(r"\S+"))).alias(
                "n_tokens"
            )
        )
        .filter(n_tokens > 0)
    )
    sources = compute_source_weights(
        materialize(
            doc_sizes.groupBy("source").agg(F.sum(n_tokens).alias("source_tokens"))
        ),
        mixture,
    )
    block = pmod(
        xxhash64(seed, *DOC_KEY), ceil(col("source_tokens") / mixture.block_tokens)
    )
    doc_blocks = join_lookup(doc_sizes, sources, ["source"]).withColumn("block", block)

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(seed, "epoch", *DOC_KEY), *DOC_KEY
    )
    midpoint = col("block_start") + F.sum(n_tokens).over(block_window) - n_tokens / 2
    return (
        join_null_safe(
            doc_blocks, _permute_blocks(doc_blocks, seed), ["source", "block"]
        )
        .withColumn("position", midpoint / budget)
        .filter(col("position") <= 1)
        .select(
            *DOC_KEY,
            "source",
            "epoch",
            "block",
            "n_tokens",
            "weight",
            "exponent",
            "position",
        )
    )


def _permute_blocks(doc_blocks: DataFrame, seed: Column) -> DataFrame:
    """Return each (block, epoch) pair that starts within its source's budget, with its starting token offset."""
    last_epoch = ceil(col("budget") / col("source_tokens")).cast("int") - 1
    block_epochs = materialize(
        doc_blocks.groupBy("source", "block", "source_tokens", "budget")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    )
    sort_keys = ["epoch", xxhash64(seed, "source", "epoch", "block"), "block"]
    return (
        accumulate(
            block_epochs,
            WindowAggregation(
                ["source"], sort_keys, {"block_end": running_sum("block_tokens")}
            ),
        )
        .withColumn("block_start", col("block_end") - col("block_tokens"))
        .filter(col("block_start") < col("budget"))
        .select("source", "block", "epoch", "block_start")
    )
