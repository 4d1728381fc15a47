"""Mix sources to target weights by proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Block ``j`` (0-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due
before slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline,
so after any number of slots, every source is less than one block away from its target share.

The schedule repeats once all sources are exactly at their target share. For a weight mapping with a
short cycle, one cycle is precomputed and each block's slot is derived from it arithmetically.
Otherwise, scheduling runs on the executors and supports any number of sources. Both strategies
produce the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_distinct,
    every,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lexmill.llm.columns import int_array_literal, integer_divide, unique_column_name
from lexmill.llm.deadlines import assign_slots
from lexmill.llm.ordering import get_shuffle_partitions, exclusive_prefix_sum
from lexmill.operators.skew import repartition_for_explode, fits_broadcast, shuffle_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize

# Weights with a longer cycle are scheduled on the executors.
MAX_CYCLE = 100_000
RANGES_PER_TASK = 4
SLOTS_PER_SPAN = 250_000
QUOTA_DIGITS = 38

# The None key groups all unlisted sources and the null source into a single source.
Weights = Mapping[str | None, float]


def cycle_quotas(weights: Weights) -> dict[str | None, int]:
    """Return the number of slots per cycle for each source, sorted by source name.

    Uses the shortest cycle that represents all weights exactly, so every source with a positive
    weight gets at least one slot.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight > 0
    }
    if not exact_weights:
        raise ValueError("at least one weight must be positive")
    total = sum(exact_weights.values())
    cycle_length = math.lcm(
        *[(weight / total).denominator for weight in exact_weights.values()]
    )
    names = sorted(exact_weights, key=lambda name: (name is None, name))
    return {name: exact_weights[name] * cycle_length // total for name in names}


def pfair_cycle(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one cycle, breaking deadline ties by source index."""
    cycle_length = sum(quotas)
    slots = [[] for _ in quotas]
    unreleased = [(0, source) for source in range(len(quotas))]
    ready = []
    for slot in range(cycle_length):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * cycle_length // quotas[source])
            heappush(ready, (deadline, source))
        _, source = heappop(ready)
        slots[source].append(slot)
        heappush(
            unreleased, (len(slots[source]) * cycle_length // quotas[source], source)
        )
    return slots


def _effective_size(size: str | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("bigint")


def temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 1.25,
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Return ``(source, weight)`` proportional to ``size ** exponent``, downweighting large sources.

    Every source gets its own weight, including tiny sources and the null source. Weights are capped
    at ``max_boost`` times the source's share of the corpus, so a small source cannot run out and
    end the mix before about ``1 / max_boost`` of the corpus is used.
    """
    if max_boost < 1:
        raise ValueError("max_boost must be at least 1")
    source_name = col(source).cast("string").alias("source")
    sizes = materialize(
        docs.groupBy(source_name).agg(F.sum(_effective_size(size)).alias("amount"))
    )
    # Safe to collect: sizes summing to n have fewer than sqrt(2 n) distinct values.
    counts = dict(sizes.groupBy("amount").count().collect())
    if not counts:
        return docs.sparkSession.sql("SELECT string(NULL) AS source, 1D AS weight")
    total = sum(amount * count for amount, count in counts.items())

    # Sort the sizes so that those that reach the cap first come last.
    amounts = sorted(
        counts, key=lambda amount: (-((amount / total) ** (1 - exponent)), amount)
    )
    scale = 0.0
    uncapped_weight = 0.0
    capped_size = total
    for amount in amounts:
        uncapped_weight += counts[amount] * (amount / total) ** exponent
        capped_size -= counts[amount] * amount
        scale = max(
            scale,
            (1 - max_boost * capped_size / total if capped_size else 1)
            / uncapped_weight,
        )
    share = col("amount") / total
    weight = least(scale * share**exponent, max_boost * share)
    return sizes.select("source", weight.alias("weight"))


def _sources_from_quotas(
    docs: DataFrame, quotas: Mapping[str | None, int]
) -> DataFrame:
    """Build a ``(name, quota, number)`` table, numbering sources from 0 in the given order."""
    columns = {
        "name": pa.array(list(quotas), pa.string()),
        "quota": pa.array(map(Decimal, quotas.values()), pa.decimal128(QUOTA_DIGITS)),
        "number": range(len(quotas)),
    }
    return materialize(docs.sparkSession.createDataFrame(pa.table(columns)))


def _sources_from_weights(weights: DataFrame) -> DataFrame:
    """Build a ``(name, quota, number)`` table of positive-weight sources, numbered in name order."""
    name = col("source").cast("string").alias("name")
    weight = col("weight")
    is_valid = every(coalesce(weight.between(0, 1), lit(False))) & (F.max(weight) > 0)
    if not weights.agg(
        is_valid & (count_distinct(struct(name)) == F.count("*"))
    ).first()[0]:
        raise ValueError(
            "each source needs one weight from 0 to 1, and one must be positive"
        )
    # Scale in two steps because Spark rounds products of higher-precision decimals.
    scale_factor = Decimal(10**12)
    scaled = (weight.cast("decimal(25, 24)") * scale_factor).cast(
        "decimal(25, 12)"
    ) * scale_factor
    quota = greatest(scaled.cast(f"decimal({QUOTA_DIGITS})"), lit(1))
    return materialize(
        weights.filter(weight > 0)
        .select(name, quota.alias("quota"))
        .orderBy(asc_nulls_last("name"))
        .withColumn("number", monotonically_increasing_id())
    )


def _with_source_number(
    docs: DataFrame, source: str, sources: DataFrame, number: str
) -> DataFrame:
    name_col = unique_column_name(docs, "name")
    lookup = sources.select(col("name").alias(name_col), col("number").alias(number))
    lookup = broadcast(lookup) if fits_broadcast(sources) else lookup
    joined = docs.join(
        lookup, col(source).cast("string") == col(name_col), "left"
    ).drop(name_col)
    default_number = sources.agg(
        F.max(col("number") + col("name").isNotNull().cast("int"))
    ).first()[0]
    return joined.withColumn(number, coalesce(number, lit(default_number)))


def _schedule_by_cycle(
    df: DataFrame,
    number: str,
    block: str,
    place: str,
    block_counts: DataFrame,
    quotas: list[int],
) -> tuple[DataFrame, int]:
    """Return ``df`` with each block's schedule in column ``place``, and the end slot of the mix."""
    cycle = pfair_cycle(quotas)
    cycle_length = sum(quotas)
    full_blocks = dict(block_counts.collect())
    end_slot = min(
        _slot_for_block(full_blocks.get(i, 0), slots, cycle_length)
        for i, slots in enumerate(cycle)
    )
    key_col = unique_column_name(df, "turn")
    slot_col = unique_column_name(df, "slot")
    lookup = pa.table(
        {
            key_col: range(cycle_length),
            slot_col: [slot for slots in cycle for slot in slots],
        }
    )
    quota = get(int_array_literal(quotas), col(number).cast("int"))
    block_index = col(block)
    schedule = struct(
        block_index.alias("block"),
        integer_divide(block_index * cycle_length, quota).alias("release"),
        integer_divide((block_index + 1) * cycle_length + quota - 1, quota).alias(
            "deadline"
        ),
        (integer_divide(block_index, quota) * cycle_length + col(slot_col)).alias(
            "slot"
        ),
    )
    scheduled = (
        df.withColumn(
            key_col,
            exclusive_prefix_sum(dict(enumerate(quotas)), col(number))
            + block_index % quota,
        )
        .join(broadcast(df.sparkSession.createDataFrame(lookup)), key_col, "left")
        .withColumn(place, when(quota.isNotNull(), schedule))
    )
    return scheduled.drop(key_col, slot_col), end_slot


def _schedule_by_spans(
    df: DataFrame,
    number: str,
    block: str,
    place: str,
    block_counts: DataFrame,
    sources: DataFrame,
) -> tuple[DataFrame, int]:
    """Like ``_schedule_by_cycle``, but schedule on the executors without a precomputed cycle.

    Each source is scheduled up to and including its first incomplete block.
    """
    sources = materialize(
        sources.drop("name").join(block_counts, "number", "left").fillna({"whole": 0})
    )
    quota = col("quota")
    block_index = col("block")
    full_blocks = col("whole")
    cycle_length, n_blocks, max_blocks, max_cycles = sources.agg(
        F.sum(quota),
        F.sum(full_blocks + 1),
        F.max(full_blocks + 1),
        F.max((full_blocks + 1) / quota.cast("double")),
    ).first()
    if (max_blocks + 1) * int(cycle_length) >= 10**QUOTA_DIGITS or max_cycles * int(
        cycle_length
    ) >= 2**62:
        raise ValueError("the weights are too far apart to number the slots")
    span_width = min(-(-n_blocks // get_shuffle_partitions(df)), SLOTS_PER_SPAN)
    first_block = col("first")
    last_block = least(col("first") + span_width - 1, full_blocks)
    chunks = sources.withColumn(
        "first", explode(sequence(lit(0), full_blocks, lit(span_width)))
    )
    blocks = (
        repartition_for_explode(chunks, "number", "first")
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("release", integer_divide(block_index * cycle_length, quota))
        .withColumn(
            "deadline",
            integer_divide((block_index + 1) * cycle_length + quota - 1, quota),
        )
    )
    slots = materialize(assign_slots(blocks, span_width))
    incomplete_blocks = slots.join(
        sources.select("number", full_blocks.alias("block")), ["number", "block"]
    )
    schedule = slots.select(
        "number", "block", struct("block", "release", "deadline", "slot")
    )
    scheduled = shuffle_join(
        df, schedule.toDF(number, block, place), [number, block], "left"
    )
    return scheduled, incomplete_blocks.agg(F.min("slot")).first()[0]


def schedule_mix(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: str | None = None,
) -> DataFrame:
    """Add ``block``, ``release``, ``deadline``, ``slot``, ``position`` and ``in_mix`` columns.

    ``weights`` is a mapping, or a ``(source, weight)`` DataFrame with weights from 0 to 1, read to
    24 decimal places. A null source in the DataFrame is equivalent to the None key in a mapping.

    Each source is shuffled by a seeded hash and split into blocks of ``block_size`` documents. If
    ``size`` is set, blocks are measured in units of that column instead, such as tokens. Each
    document then counts as at least 1 and belongs to the block it starts in, regardless of length.

    The mix ends at the first slot whose source has no full block left, since the weights cannot be
    maintained past that point. All rows are returned, including duplicates; ``in_mix`` flags those
    before that slot, and ``position`` orders them. Rows from a source with no weight get nulls and
    are excluded from the mix. Null ids and null or empty texts get no special handling. Empty input
    produces empty output.
    """
    require_positive(block_size=block_size)
    quotas = {} if isinstance(weights, DataFrame) else cycle_quotas(weights)
    sources = (
        _sources_from_quotas(docs, quotas) if quotas else _sources_from_weights(weights)
    )
    number_col, hash_col, range_col, offset_col, block_col, schedule_col = (
        unique_column_name(docs, name)
        for name in ("number", "order", "range", "offset", "block", "place")
    )

    # Partition by hash range to spread a large source across all tasks while preserving its order.
    range_width = 2**62 // (RANGES_PER_TASK * get_shuffle_partitions(docs))
    df = (
        _with_source_number(docs, source, sources, number_col)
        .withColumn(hash_col, shiftrightunsigned(xxhash64(lit(seed), doc_id, text), 2))
        .withColumn(range_col, integer_divide(col(hash_col), range_width))
    )
    totals = materialize(
        df.groupBy(number_col, range_col).agg(
            F.sum(_effective_size(size)).alias("amount")
        )
    )
    range_offset = F.sum("amount").over(
        Window.partitionBy(number_col).orderBy(range_col)
    ) - col("amount")
    range_window = Window.partitionBy(number_col, range_col).orderBy(
        hash_col, doc_id, _effective_size(size)
    )
    running_size = F.sum(_effective_size(size)).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    df = shuffle_join(
        df,
        totals.select(number_col, range_col, range_offset.alias(offset_col)),
        [number_col, range_col],
    ).withColumn(offset_col, col(offset_col) + running_size - _effective_size(size))

    df = df.withColumn(block_col, integer_divide(col(offset_col), block_size))
    block_counts = totals.groupBy(col(number_col).alias("number")).agg(
        integer_divide(F.sum("amount"), block_size).alias("whole")
    )
    if 0 < sum(quotas.values()) <= MAX_CYCLE:
        df, end_slot = _schedule_by_cycle(
            df, number_col, block_col, schedule_col, block_counts, list(quotas.values())
        )
    else:
        df, end_slot = _schedule_by_spans(
            df, number_col, block_col, schedule_col, block_counts, sources
        )
    output_cols = {
        name: col(schedule_col)[name]
        for name in ("block", "release", "deadline", "slot")
    }
    output_cols["position"] = (
        output_cols["slot"] * block_size + col(offset_col) % block_size
    )
    output_cols["in_mix"] = coalesce(output_cols["slot"] < end_slot, lit(False))
    return df.withColumns(output_cols).drop(
        number_col, hash_col, range_col, offset_col, block_col, schedule_col
    )


def _slot_for_block(block: int, slots: Sequence[int], cycle_length: int) -> int:
    full_cycles, index_in_cycle = divmod(block, len(slots))
    return full_cycles * cycle_length + slots[index_in_cycle]
