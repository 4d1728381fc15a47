"""Distributed Bloom filters over 64-bit hashes, used to prefilter rows before a shuffle.

A filter for a whole corpus is too large for one machine, so it is hash-partitioned into slices,
each built by one task. Map tasks shuffle only packed hashes, 8 bytes each and at most two copies of
a hash per message; the rows themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lexmill.llm.batches import convert_column
from lexmill.llm.ordering import get_shuffle_partitions

# Four bits in one 64-bit word per hash, and four hashes per word, give a 0.5% false positive rate.
BITS_PER_HASH = 4
HASHES_PER_WORD = 4
HASHES_PER_SLICE = 1 << 22
HASHES_PER_MESSAGE = 1 << 20
MAX_FILTER_BYTES = 128 << 20
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HashPredicate = Callable[[Column], Column]


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * GOLDEN_RATIO_MULTIPLIER
    masks = np.zeros_like(hashes)
    for bit in range(BITS_PER_HASH):
        masks |= np.uint64(1) << ((mixed >> np.uint64(58 - 6 * bit)) & np.uint64(63))
    return masks


class _BloomFilterSlice:
    """A blocked Bloom filter that stores all bits for a hash in one 64-bit word."""

    def __init__(self, n_words: int):
        self.words = np.zeros(max(n_words, 1), np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(
            self.words, hashes % np.uint64(len(self.words)), _bit_masks(hashes)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = _bit_masks(hashes)
        return self.words[hashes % np.uint64(len(self.words))] & masks == masks


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy().view(np.uint64))
        n_buffered += len(batch)
        if n_buffered >= HASHES_PER_MESSAGE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _route_hashes_to_slices(
    batches: Iterator[pa.RecordBatch], n_slices: int
) -> Iterator[pa.RecordBatch]:
    for hashes in _coalesce_batches(batches):
        distinct, counts = np.unique(hashes, return_counts=True)
        local_hashes, slice_ids = np.divmod(
            np.repeat(distinct, counts.clip(max=2)), np.uint64(n_slices)
        )
        order = np.argsort(slice_ids, kind="stable")
        unique_slice_ids, starts = np.unique(slice_ids[order], return_index=True)
        packed = [part.tobytes() for part in np.split(local_hashes[order], starts[1:])]
        yield pa.record_batch(
            {"slice": unique_slice_ids.astype(np.int32), "packed": packed}
        )


def _find_repeated_hashes(
    messages: Iterator[np.ndarray], capacity: int
) -> Iterator[np.ndarray]:
    seen = _BloomFilterSlice(capacity // HASHES_PER_WORD)
    for hashes in messages:
        is_duplicate = seen.may_hold(hashes)
        is_duplicate[1:] |= hashes[1:] == hashes[:-1]
        seen.add(hashes)
        yield hashes[is_duplicate]


def _build_filter(
    hashes: DataFrame, duplicates_only: bool, max_bytes: int
) -> HashPredicate:
    n_hashes = hashes.count()
    n_slices = max(get_shuffle_partitions(hashes), n_hashes // HASHES_PER_SLICE)

    def build_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packed = (
            payload for batch in batches for payload in batch["packed"].to_pylist()
        )
        messages = (np.frombuffer(payload, np.uint64) for payload in packed)
        if duplicates_only:
            messages = _find_repeated_hashes(messages, n_hashes // n_slices)
        members = np.unique(np.concatenate(list(messages)))
        bloom = _BloomFilterSlice(
            min(len(members) // HASHES_PER_WORD, max_bytes // 8 // n_slices)
        )
        bloom.add(members)
        slice_id = pa.array([key[0].as_py()], pa.int32())
        yield pa.record_batch({"slice": slice_id, "packed": [bloom.words.tobytes()]})

    schema = "slice int, packed binary"
    slices = dict(
        hashes.mapInArrow(
            lambda batches: _route_hashes_to_slices(batches, n_slices), schema
        )
        .groupBy("slice")
        .applyInArrow(build_slice, schema)
        .collect()
    )
    slice_words = [
        np.frombuffer(slices.get(i, bytes(8)), np.uint64) for i in range(n_slices)
    ]
    lengths = np.array([len(part) for part in slice_words], np.uint64)
    offsets = np.cumsum(lengths) - lengths
    words = hashes.sparkSession.sparkContext.broadcast(np.concatenate(slice_words))

    def probe(values: pa.Array) -> pa.Array:
        local_hashes, slice_ids = np.divmod(
            values.to_numpy().view(np.uint64), np.uint64(n_slices)
        )
        masks = _bit_masks(local_hashes)
        return pa.array(
            words.value[offsets[slice_ids] + local_hashes % lengths[slice_ids]] & masks
            == masks
        )

    return lambda value: convert_column(value, lambda: probe, "boolean")


def build_membership_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> HashPredicate:
    """Build a Bloom filter predicate that matches every value in the single column of ``hashes``.

    The broadcast filter is capped at ``max_bytes``, with a minimum of one word per slice. Below two
    bytes per member the false positive rate rises, but there are never false negatives.
    """
    return _build_filter(hashes, False, max_bytes)


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> HashPredicate:
    """Like ``build_membership_filter``, but for the values that occur more than once.

    The large filter of all values seen stays local to the tasks that build its slices. Only values
    that it already contains on insertion are added to the broadcast filter.
    """
    return _build_filter(hashes, True, max_bytes)
