"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size token blocks. The mix is a
sequence of slots holding one block each. Slot ``i`` maps to the point ``i / golden ratio`` modulo 1 and is assigned to
the source whose cumulative weight interval contains that point; a source's n-th slot gets its n-th block. These points
are evenly distributed, so any contiguous part of the mix also approximates the target proportions.

Ranks and offsets are computed per range bucket, so no task sorts an entire source. Only the table with one row per
source is processed in a single partition.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.llm.corpus import WORD_PATTERN, text_or_empty
from loanlab.operators.ordering import RANGE_BUCKET, running_totals
from loanlab.parallel import shuffle_partitions
from loanlab.sources.scratch import materialize

# Maps the source column to a weight expression, evaluated over a table with one row per source.
Weights = Callable[[Column], Column]

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_RANGES_PER_TASK = 4


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Look up weights by source name. Unlisted sources get zero weight and are excluded from the mix."""
    return lambda source: F.coalesce(
        *(F.when(source.eqNullSafe(name), w) for name, w in weights.items()), F.lit(0)
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    return lambda source: F.lit(list(weights))[
        (F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1)
        % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """Per-source token targets and the block schedule for a mix.

    ``sources`` has the ``source_size``, ``weight`` and ``target`` of each source. ``schedule`` has one row per document
    segment in a block: tokens ``start`` to ``end`` of ``doc_id`` are placed at ``position`` in the block for ``slot``.
    """

    sources: DataFrame
    schedule: DataFrame
    _sizes: DataFrame
    _contents: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source``."""
        tokens_taken = self.schedule.groupBy("row_id").agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        usage_df = (
            _join_sources(self._sizes, self.sources)
            .join(tokens_taken, "row_id", "left")
            .fillna({"taken": 0})
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the selected input rows, unchanged and in schedule order, once per epoch that uses them.

        Texts are never truncated: a document that crosses its source's target is included if at least half is scheduled.
        """
        occurrences = self.schedule.groupBy("row_id", "epoch", "content", "size").agg(
            F.min(F.struct("slot", "position")).alias("reached"),
            F.max("end").alias("taken"),
        )
        distinct_rows = self._contents.groupBy("content").agg(
            F.first("row").alias("row")
        )
        selected = occurrences.filter(2 * F.col("taken") >= F.col("size")).select(
            "content", "reached"
        )
        return (
            distinct_rows.join(selected, "content").orderBy("reached").select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 2048,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus size, reading each source at most ``max_epochs`` times.

    ``docs`` needs ``doc_id`` and ``source`` columns. Token counts come from ``size``, or default to the word count of
    ``text``. A source's shortfall is redistributed to the others by weight; if all are exhausted, the mix is smaller.
    Targets are rounded down to whole tokens, so a source's last block may be partial. Long documents span blocks.

    A null source is treated as a separate source. Null or empty texts contribute no tokens. IDs may be null, and
    duplicate rows are counted separately. Extra columns, whatever their names, never affect which IDs are selected. The
    result is deterministic, and empty input produces an empty mix.
    """
    if volume < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs and block_tokens must be positive"
        )
    num_tokens = (
        F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("content")
    sizes = docs.select(
        "doc_id", "source", num_tokens.cast("long").alias("size"), row_hash
    )
    sizes = materialize(sizes.withColumn("row_id", F.monotonically_increasing_id()))

    sources = materialize(
        _assign_block_ranges(
            _allocate_targets(sizes, weights, volume, max_epochs), block_tokens
        )
    )
    schedule = _build_blocks(_join_sources(sizes, sources), block_tokens, seed).join(
        _assign_blocks_to_slots(sources), "block"
    )
    return MixPlan(
        sources,
        schedule.drop("block"),
        sizes,
        docs.select(F.struct("*").alias("row"), row_hash),
    )


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "name")
    return sizes.join(renamed_sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _allocate_targets(
    sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: each source gets a shared level times its weight, capped at its capacity.

    Sources saturate in order of capacity / weight. Each candidate level assumes all preceding sources are saturated. It
    never overestimates and is exact for the first unsaturated source, so the true level is the maximum candidate.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.withColumn(
        "weight", F.greatest(weights(F.col("source")).cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)

    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    global_window = Window.partitionBy()
    allocated = F.coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0.0),
    )
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    level = F.when(
        weight > 0,
        (F.sum("source_size").over(global_window) * volume - allocated)
        / remaining_weight,
    )
    target = F.least(
        capacity, F.coalesce(F.max("level").over(global_window), F.lit(0.0)) * weight
    )
    return (
        weighted.withColumn("level", level).withColumn("target", target).drop("level")
    )


def _assign_block_ranges(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each source an integer token ``quota`` and ``blocks`` consecutive block IDs from ``first_block``."""
    quotas = targets.withColumn("quota", F.floor(F.round("target", 6)))
    block_counts = quotas.withColumn(
        "blocks", _integer_divide(F.col("quota") + block_tokens - 1, block_tokens)
    )
    return block_counts.withColumn(
        "first_block", F.sum("blocks").over(Window.orderBy("source")) - F.col("blocks")
    )


def _build_blocks(docs: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle and pack documents into numbered blocks, returning one row per document segment."""
    range_bits = (_RANGES_PER_TASK * shuffle_partitions(docs.sparkSession)).bit_length()
    epochs = F.sequence(
        F.lit(0), _integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    epoch_docs = docs.filter((F.col("size") > 0) & (F.col("quota") > 0)).withColumn(
        "epoch", F.explode(epochs)
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "doc_id", "size")
    epoch_docs = epoch_docs.withColumns(
        {
            RANGE_BUCKET: F.shiftright(sort_key, 64 - range_bits),
            "turn": F.struct(sort_key, "content"),
        }
    )
    with_totals = running_totals(epoch_docs, ["first_block", "epoch"], "turn", ["size"])

    doc_start = (
        F.col("epoch") * F.col("source_size") + F.col("running_size") - F.col("size")
    )
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_indices = F.sequence(
        _integer_divide(doc_start, block_tokens),
        _integer_divide(doc_end - 1, block_tokens),
    )
    block_start = F.col("nth") * block_tokens
    return (
        with_totals.filter(doc_start < doc_end)
        .withColumn("nth", F.explode(block_indices))
        .select(
            (F.col("first_block") + F.col("nth")).alias("block"),
            F.greatest(doc_start - block_start, F.lit(0)).alias("position"),
            F.greatest(block_start - doc_start, F.lit(0)).alias("start"),
            (F.least(block_start + block_tokens, doc_end) - doc_start).alias("end"),
            *("doc_id", "source", "size", "epoch", "row_id", "content"),
        )
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride near ``num_slots / golden ratio`` that is coprime with ``num_slots``.

    Its multiples modulo ``num_slots`` visit every residue once, so each source gets exactly one slot per block. Their
    discrepancy is bounded by the sum of the continued fraction terms of ``stride / num_slots``, so the stride with the
    smallest sum is chosen.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots / _GOLDEN_RATIO)
    candidates = [
        stride
        for stride in range(max(ideal - 32, 1), ideal + 33)
        if math.gcd(stride, num_slots) == 1
    ]
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _assign_blocks_to_slots(sources: DataFrame) -> DataFrame:
    """Return the ``block`` assigned to each ``slot``."""
    spark = sources.sparkSession
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    bucket_width = num_slots // (_RANGES_PER_TASK * shuffle_partitions(spark)) + 1
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    points = spark.range(num_slots).toDF("slot").withColumn("point", point)

    # Split the cumulative weights into equal-width buckets to turn the point-to-source range join into an equi-join.
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    buckets = F.explode(
        F.sequence(
            _integer_divide(first_block, bucket_width),
            _integer_divide(last_block, bucket_width),
        )
    )
    source_ranges = sources.filter(F.col("blocks") > 0).select(
        "first_block", "blocks", buckets.alias("cell")
    )
    in_range = (_integer_divide(F.col("point"), bucket_width) == F.col("cell")) & F.col(
        "point"
    ).between(first_block, last_block)
    assigned_slots = points.join(source_ranges, in_range).select(
        "slot", "first_block", F.lit(1).cast("long").alias("slots")
    )

    bucketed = assigned_slots.withColumn(
        RANGE_BUCKET, _integer_divide(F.col("slot"), bucket_width)
    )
    ranked = running_totals(bucketed, ["first_block"], "slot", ["slots"])
    return ranked.select(
        "slot", (first_block + F.col("running_slots") - 1).alias("block")
    )
