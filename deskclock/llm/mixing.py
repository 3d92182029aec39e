"""Mix data sources with temperature sampling, using only DataFrame operations.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: an exponent
of 1 keeps the original mix, and 0 weights all sources equally. The weight determines the source's
share of the token budget, and therefore its number of epochs.

Each source's documents are hashed into blocks, and every epoch visits the blocks in a new random
order until the budget is exhausted. ``n`` documents produce about ``sqrt(n)`` blocks, so a task
sorts only about that many rows, however large the source is.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskclock.llm.documents import to_utf8_bytes
from deskclock.operators.skew import join_dimension
from deskclock.storage.scratch import materialize

TARGET_ENTROPY = 0.95
MAX_EPOCHS = 4.0

# Each pass over the sources evaluates all possible midpoints for this many bisection steps.
BISECTION_STEPS_PER_PASS = 6
BISECTION_PASSES = 5

_ROUNDING_TOLERANCE = 1e-12


def estimate_token_count() -> Column:
    """Estimate a document's token count without a tokenizer: words plus one end-of-text token."""
    return F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+"))) + 1


def mix_sources(
    docs_df: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, using :func:`compute_temperature_weights`.

    Each row has the full input row as ``document``, its ``tokens``, its zero-based ``epoch``, its
    source's ``weight``, and a ``position`` between 0 and 1. Sorting by ``position`` preserves each
    source's block order and interleaves the sources evenly across the training run.

    ``tokens`` is the token count expression, by default :func:`estimate_token_count`; every row
    counts as at least 1. Each source's total is within half a document of its budget. A null source
    is treated like any other. Rows with the same id and text are sampled together, as a single
    document of their combined size.
    """
    token_count = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("long"), F.lit(1)
    )
    keyed_df = docs_df.select(
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        token_count.alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", to_utf8_bytes()).alias("draw"),
        F.struct("*").alias("document"),
    )
    sample_keys_df = materialize(keyed_df.drop("document"))
    sizes_df = sample_keys_df.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"),
        F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
    )
    weights_df = compute_temperature_weights(
        materialize(sizes_df), budget_share, target_entropy, max_epochs
    )
    cutoffs_df = materialize(_with_budget_cutoff(weights_df, sample_keys_df, seed))

    epoch = F.col("epoch")
    last_epoch = F.col("last_epoch")
    joined_df = join_dimension(keyed_df, cutoffs_df, ["source"], like=sample_keys_df)
    exploded_df = joined_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    rank = _block_sort_key(epoch, seed)
    last_rank = F.col("last_rank")
    in_last_block = (rank == last_rank) & (F.col("draw") <= F.col("last_draw"))
    position = (epoch + _to_unit_interval(rank)) / (
        last_epoch + _to_unit_interval(last_rank)
    )
    return exploded_df.where(
        (epoch < last_epoch) | (rank < last_rank) | in_last_block
    ).select("document", "tokens", "epoch", "weight", position.alias("position"))


def compute_temperature_weights(
    sizes_df: DataFrame,
    budget_share: float = 1.0,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add ``exponent, weight, epochs`` columns to a table of positive ``source_tokens`` per source.

    The budget is ``budget_share`` times the total token count. The exponent is lowered from 1 until
    the entropy of the weights reaches ``target_entropy`` times that of a uniform distribution, or
    until a source would exceed ``max_epochs``, whichever comes first.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError("budget_share must be positive and at most max_epochs")
    num_sources, total_tokens = sizes_df.agg(
        F.count("*"), F.sum("source_tokens")
    ).first()
    share = F.col("source_tokens") / (total_tokens or 1)
    raw_weight = F.pow(share, "exponent")
    weight_sum = F.sum(raw_weight)
    entropy = F.log(weight_sum) - F.sum(raw_weight * F.log(raw_weight)) / weight_sum
    exceeds_entropy = (
        entropy > target_entropy * math.log(num_sources or 1) + _ROUNDING_TOLERANCE
    )
    exceeds_epochs = (
        budget_share * F.max(raw_weight / share) / weight_sum
        > max_epochs + _ROUNDING_TOLERANCE
    )

    low, high, weight_sum_at_high = 0.0, 1.0, 1.0
    for _ in range(BISECTION_PASSES):
        step = (high - low) / 2**BISECTION_STEPS_PER_PASS
        midpoints = [low + step * index for index in range(2**BISECTION_STEPS_PER_PASS)]
        by_exponent = sizes_df.withColumn(
            "exponent", F.explode(F.lit(midpoints))
        ).groupBy("exponent")
        candidates_df = by_exponent.agg(
            weight_sum, (exceeds_entropy | exceeds_epochs).alias("too_low")
        )
        feasible_rows = candidates_df.where("not too_low").drop("too_low").collect()
        high, weight_sum_at_high = min(
            feasible_rows, default=(high, weight_sum_at_high)
        )
        if high == low:
            break
        low = high - step
    weights_df = sizes_df.withColumn("exponent", F.lit(high)).withColumn(
        "weight", raw_weight / weight_sum_at_high
    )
    epochs = F.least(budget_share * F.col("weight") / share, F.lit(float(max_epochs)))
    return weights_df.withColumn("epochs", epochs)


def _with_budget_cutoff(
    weights_df: DataFrame, sample_keys_df: DataFrame, seed: int
) -> DataFrame:
    """Find the epoch, block and document at which each source's token budget is exhausted."""
    tokens, remaining = F.col("tokens"), F.col("left")
    budget = F.round(F.col("epochs") * F.col("source_tokens")).cast("long")
    last_epochs_df = weights_df.select(
        "source",
        "weight",
        "blocks",
        F.call_function("div", budget, F.col("source_tokens")).alias("last_epoch"),
        (budget % F.col("source_tokens")).alias("left"),
    )

    def compute_remaining_budget(
        budget_df: DataFrame, df: DataFrame, order_col: str
    ) -> DataFrame:
        """Sum tokens per ``order_col`` value and set ``left`` to the budget remaining before it."""
        totals_df = df.groupBy(*budget_df.columns, order_col).agg(
            F.sum(tokens).alias("tokens")
        )
        running_total = F.sum(tokens).over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return totals_df.withColumn("left", remaining - running_total + tokens)

    rank = _block_sort_key(F.col("last_epoch"), seed)
    ranked_df = join_dimension(sample_keys_df, last_epochs_df, ["source"]).withColumn(
        "last_rank", rank
    )
    blocks_df = compute_remaining_budget(last_epochs_df, ranked_df, "last_rank")
    last_blocks_df = materialize(
        blocks_df.where((remaining >= 0) & (remaining < tokens))
    )
    joined_df = join_dimension(
        sample_keys_df, last_blocks_df.drop("tokens"), ["source"]
    )
    docs_df = compute_remaining_budget(
        last_blocks_df.drop("tokens"),
        joined_df.where(rank == F.col("last_rank")),
        "draw",
    )
    last_draw = F.max(F.when(2 * remaining >= tokens, F.col("draw"))).alias("last_draw")
    return docs_df.groupBy("source", "weight", "blocks", "last_epoch", "last_rank").agg(
        last_draw
    )


def _block_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key of a document's block in the given epoch's permutation."""
    return F.xxhash64(F.lit(seed), "source", epoch, F.pmod("draw", "blocks"))


def _to_unit_interval(rank: Column) -> Column:
    return (F.shiftright(rank, 12) + 0.5) / 2.0**52 + 0.5
