"""Distributed earliest-deadline-first (EDF) scheduling of blocks that take one slot each.

Time is partitioned into spans. A block that is released and due within one span is scheduled in
that span. At most one block per source crosses each span boundary. Only these crossing blocks go
through a single task, which assigns them to spans based on the slots the other blocks leave free.
Each span is then scheduled independently. The result matches sequential EDF, because the set of
occupied slots does not depend on the order of the blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from lexmill.llm.columns import integer_divide
from lexmill.operators.skew import repartition_for_explode

BATCH_ROWS = 10_000

# Column order matters: blocks are compared as tuples to determine their priority.
BLOCK_COLUMNS = ["deadline", "number", "block", "release"]
CROSSING = ["span", "free", *BLOCK_COLUMNS]
SETTLED = ["span", *BLOCK_COLUMNS]
SERVED = ["slot", *BLOCK_COLUMNS]


def _iter_tuples(
    table: pa.Table | pa.RecordBatch, columns: list[str]
) -> Iterator[tuple]:
    return zip(*[table[name].to_pylist() for name in columns])


def _table(rows: Iterable[tuple], columns: list[str]) -> pa.Table:
    return pa.table([pa.array(values, pa.int64()) for values in zip(*rows)], columns)


def _bigint_schema(columns: list[str]) -> str:
    return ", ".join(f"`{name}` bigint" for name in columns)


def _schedule_blocks(blocks: Iterable[tuple], slot: int) -> Iterator[tuple]:
    """Yield ``(slot, *block)`` in EDF order from ``slot`` on, skipping slots with no ready block."""
    unreleased = sorted(blocks, key=lambda block: -block[-1])
    ready = []
    while unreleased or ready:
        if not ready:
            slot = max(slot, unreleased[-1][-1])
        while unreleased and unreleased[-1][-1] <= slot:
            heappush(ready, unreleased.pop())
        yield slot, *heappop(ready)
        slot += 1


def _find_crossing_blocks(
    blocks: list[tuple], span: int, width: int
) -> Iterator[tuple]:
    """Yield each block due after its span, with the span's free slot count before its release.

    A final sentinel row, with null block columns, holds the span's total number of free slots.
    """
    start, end = span * width, (span + 1) * width
    occupied_slots = [
        row[0]
        for row in _schedule_blocks(
            (block for block in blocks if block[0] <= end), start
        )
    ]
    for block in blocks:
        if block[0] > end:
            yield span, block[-1] - start - bisect_left(
                occupied_slots, block[-1]
            ), *block
    yield span, width - len(occupied_slots), *[None] * len(BLOCK_COLUMNS)


def _assign_crossing_blocks(
    crossing_rows: Iterable[tuple], width: int
) -> Iterator[tuple]:
    """Yield ``(assigned span, *block)`` for each crossing block. Input must be sorted by time."""
    pending, current_span, used_slots = [], 0, 0

    def fill_slots(span: int, n_slots: int) -> list[tuple]:
        return [(span, *heappop(pending)) for _ in range(min(n_slots, len(pending)))]

    for span, free_slots, *block in crossing_rows:
        while pending and current_span < span:
            yield from fill_slots(current_span, width)
            current_span += 1
        yield from fill_slots(span, free_slots - used_slots)
        if block[0] is None:
            current_span, used_slots = span + 1, 0
        else:
            current_span, used_slots = span, free_slots
            heappush(pending, tuple(block))
    while pending:
        yield from fill_slots(current_span, width)
        current_span += 1


def assign_slots(blocks: DataFrame, width: int) -> DataFrame:
    """Assign a ``slot`` to each ``(number, block, release, deadline)`` row.

    All deadlines must be feasible. Ties go to the lower source ``number``. ``width`` is the number
    of slots per span; it controls how the work is partitioned and does not affect the result.
    """

    def find_crossing(key: tuple, table: pa.Table) -> pa.Table:
        return _table(
            _find_crossing_blocks(
                list(_iter_tuples(table, BLOCK_COLUMNS)), key[0].as_py(), width
            ),
            CROSSING,
        )

    def assign_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _assign_crossing_blocks(
            chain.from_iterable(_iter_tuples(batch, CROSSING) for batch in batches),
            width,
        )
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield from _table(chunk, SETTLED).to_batches()

    def schedule_span(key: tuple, table: pa.Table) -> pa.Table:
        return _table(
            _schedule_blocks(
                _iter_tuples(table, BLOCK_COLUMNS), key[0].as_py() * width
            ),
            SERVED,
        )

    blocks = blocks.select(
        integer_divide(col("release"), width).alias("span"), *BLOCK_COLUMNS
    )
    crossing_blocks = (
        repartition_for_explode(blocks, "span")
        .groupBy("span")
        .applyInArrow(find_crossing, _bigint_schema(CROSSING))
        .repartition(1)
        .sortWithinPartitions("span", "free", asc_nulls_last("deadline"))
        .mapInArrow(assign_spans, _bigint_schema(SETTLED))
    )
    local_blocks = blocks.filter(col("deadline") <= (col("span") + 1) * width)
    by_span = repartition_for_explode(
        local_blocks.unionByName(crossing_blocks), "span"
    ).groupBy("span")
    return by_span.applyInArrow(schedule_span, _bigint_schema(SERVED))
