"""Temperature-based source mixing using only built-in DataFrame functions.

Each source's weight is its token share raised to an exponent, then normalized: 1 preserves the original proportions
and 0 weights all sources equally. The token budget is allocated by weight. Each source's documents are hashed into
blocks, which are sampled in a new seeded order every epoch until the source's budget is exhausted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from monthcast.llm.frames import broadcast_if_small, unpack_struct
from monthcast.storage import Store, materialize, scratch_tables

# Evaluate all possible midpoints of the next five bisection steps in a single Spark job.
_BISECTIONS_PER_JOB = 5
_EXPONENT_PRECISION = 1e-6


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for the mix.

    ``entropy`` is the entropy of the weights relative to a uniform distribution; a corpus that already meets it
    keeps its original proportions. ``max_epochs`` caps how often a source is repeated and takes precedence over the
    entropy target. ``budget`` is the output token count as a multiple of the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "entropy must lie between 0 and 1, and budget between 0 and max_epochs"
            )


def count_words(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def _temperature_stats(sources: DataFrame, exponents: list[float]) -> DataFrame:
    """Compute the normalizer ``norm``, ``entropy`` in nats and maximum per-source ``epochs`` for each exponent."""
    tokens = col("source_tokens")
    raw_weight = F.pow("source_tokens", "exponent")
    norm = F.sum(raw_weight)
    return (
        sources.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(
            norm.alias("norm"),
            F.sum(tokens).alias("corpus_tokens"),
            (log(norm) - F.sum(raw_weight * log(raw_weight)) / norm).alias("entropy"),
            log(count("*")).alias("max_entropy"),
            (F.max(raw_weight / tokens) * F.sum(tokens) / norm).alias("epochs"),
        )
    )


def bisect_exponent(sources: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent in [0, 1] for which the mix exceeds neither the target entropy nor ``max_epochs``.

    Both metrics decrease as the exponent increases. Returns 1 if no exponent qualifies. ``sources`` is never
    collected to the driver.
    """
    exceeds_target = (col("entropy") > target.entropy * col("max_entropy")) | (
        col("epochs") * target.budget > target.max_epochs
    )
    low, width = 0.0, 1.0
    while width > _EXPONENT_PRECISION:
        width /= 2**_BISECTIONS_PER_JOB
        midpoints = [low + width * step for step in range(1, 2**_BISECTIONS_PER_JOB)]
        low = max(
            (
                row.exponent
                for row in _temperature_stats(sources, midpoints)
                .filter(exceeds_target)
                .collect()
            ),
            default=low,
        )
    return low + width


def temperature_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget``. Expects one row per source with ``source_tokens`` > 0."""
    exponent = bisect_exponent(sources, target)
    norm, corpus_tokens = _temperature_stats(sources, [exponent]).select(
        "norm", "corpus_tokens"
    ).first() or (1.0, 0)
    weight = F.pow("source_tokens", exponent) / norm
    budget = F.round(weight * (target.budget * corpus_tokens)).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _blocks_per_epoch(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Select each epoch's blocks up to the token budget. ``left`` is the budget remaining before each block."""
    tokens, source_tokens, budget, epoch = map(
        col, ["tokens", "source_tokens", "budget", "epoch"]
    )
    epoch_window = Window.partitionBy("source", epoch).orderBy(
        xxhash64(lit(seed), "source", epoch, "block"), "block"
    )
    preceding_tokens = epoch * source_tokens + F.sum(tokens).over(epoch_window) - tokens
    return (
        blocks.join(weights.filter(budget > 0), "source")
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr("int((budget - 1) div source_tokens)"))),
        )
        .withColumns(
            {"left": budget - preceding_tokens, "position": preceding_tokens / budget}
        )
        .filter((col("left") > 0) | ((epoch + 1) * source_tokens <= budget))
    )


def _build_sampling_plan(
    doc_tokens: DataFrame, target: MixTarget, seed: int, store: Store
) -> DataFrame:
    """Return one row per sampled (source, block, epoch). Partial blocks include only ``draw <= last_draw``."""
    blocks = store(
        doc_tokens.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    )
    sources = store(
        blocks.groupBy("source")
        .agg(F.sum("tokens").alias("source_tokens"))
        .filter("source_tokens > 0")
    )
    epoch_blocks = store(
        _blocks_per_epoch(blocks, temperature_weights(sources, target), seed)
    )

    plan_keys = ["source", "block", "epoch"]
    partial_blocks = epoch_blocks.filter(col("left") < col("tokens")).select(
        *plan_keys, "left"
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*plan_keys).orderBy("draw")
    ) - col("tokens")
    cutoffs = (
        doc_tokens.join(broadcast_if_small(partial_blocks), ["source", "block"])
        .groupBy(*plan_keys, "left", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("spent", preceding_tokens)
        .filter(col("spent") < col("left"))
        .groupBy(*plan_keys)
        .agg(F.max("draw").alias("last_draw"))
    )
    return epoch_blocks.select(*plan_keys, "position", "weight").join(
        cutoffs, plan_keys, "left"
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    n_blocks: int = 1024,
    seed: int = 0,
    source_column: str = "source",
    key_columns: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Resample documents to the target mix, returning each once per epoch that samples it (possibly never).

    Adds or overwrites three columns: the zero-based ``epoch``, the source's ``weight``, and ``position``, the
    fraction of the source's budget consumed before the document's block. Sort by ``position`` to interleave sources
    evenly for training. ``tokens`` is the per-document token count and defaults to the word count.

    Texts are never truncated, so a source may exceed its budget by less than the size of its last document. Null is
    treated as a regular source. Null and empty texts use no budget and are sampled with their block, but a source
    with no tokens gets no weight. Rows with the same ``key_columns`` values are included or excluded together.
    Empty input produces empty output.

    Documents are not shuffled as long as the sampling plan (up to ``n_blocks`` rows per source and epoch) is small
    enough to broadcast. A block's ids are sorted in a single task, so increase ``n_blocks`` for very large sources.
    """
    token_count = greatest(
        count_words("text") if tokens is None else tokens.cast("long"), lit(0)
    )
    sample_hash = xxhash64(lit(seed), *key_columns)
    # Wrap the source in a struct to make the join key null-safe.
    sampling_columns = [
        struct(col(source_column).alias("name")).alias("source"),
        pmod(sample_hash, lit(n_blocks)).alias("block"),
        sample_hash.alias("draw"),
    ]
    with scratch_tables(documents.sparkSession, "mix") as store:
        doc_tokens = store(
            documents.select(*sampling_columns, token_count.alias("tokens"))
        )
        plan = materialize(
            _build_sampling_plan(doc_tokens, target, seed, store), "mix-plan"
        )
    keyed_docs = documents.select(*sampling_columns, struct("*").alias("document"))
    sampled_docs = keyed_docs.join(
        broadcast_if_small(plan), ["source", "block"]
    ).filter("last_draw IS NULL OR draw <= last_draw")
    return unpack_struct(
        sampled_docs,
        "document",
        {name: col(name) for name in ["epoch", "position", "weight"]},
    )
