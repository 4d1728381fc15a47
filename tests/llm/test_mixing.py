"""Tests for source mixing with a proportionate-fair (Pfair) schedule."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm import jobs, mixing
from lexmill.llm.mixing import (
    MAX_CYCLE,
    cycle_quotas,
    pfair_cycle,
    schedule_mix,
    temperature_weights,
)
from lexmill.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)


def assert_within_quotas(sequence, quotas):
    """Assert that each source is less than one block from its target share after every slot."""
    scheduled, total = Counter(), sum(quotas.values())
    for elapsed, source in enumerate(sequence, 1):
        scheduled[source] += 1
        assert all(
            abs(scheduled[name] * total - elapsed * quotas[name]) < total
            for name in quotas
        )


def earliest_deadline_first(weights, block_counts):
    """Yield ``(source, block, release, deadline)`` per slot until the next source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled = Counter()
    while True:
        deadline, name, release = min(
            (math.ceil((scheduled[name] + 1) / share), name, scheduled[name] // share)
            for name, share in shares.items()
            if scheduled[name] // share <= scheduled.total()
        )
        if scheduled[name] == block_counts[name]:
            return
        yield name, scheduled[name], release, deadline
        scheduled[name] += 1


def corpus(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark, [(i, "x" * (i % 9), name) for i, name in enumerate(sources)]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_cycle_stays_within_quotas(quotas):
    sources = {
        slot: source
        for source, slots in enumerate(pfair_cycle(quotas))
        for slot in slots
    }
    assert_within_quotas(
        [sources[slot] for slot in range(sum(quotas))], dict(enumerate(quotas))
    )


def test_cycle_quotas_are_exact_for_any_cycle_length():
    assert cycle_quotas({None: 0.1, "b": 0.3, "a": 0.6, "c": 0}) == {
        "a": 6,
        "b": 3,
        None: 1,
    }
    quotas = cycle_quotas({"a": math.pi, "b": 10 - math.pi})
    assert quotas == {"a": 3_141_592_653_589_793, "b": 6_858_407_346_410_207}
    assert cycle_quotas({"a": 1, None: 1e-9}) == {"a": 10**9, None: 1}
    for weights in ({}, {"a": 0}, {"a": 1, "b": -1}, {"a": math.nan}):
        with pytest.raises(ValueError, match="weight"):
            cycle_quotas(weights)


def test_mix_matches_sequential_schedule(spark, as_if_large):
    weights = {"a": 7, "b": 2, "c": 1, "d": 1}
    docs = corpus(spark, a=900, b=50, c=70, d=70, e=5)
    rows = schedule_mix(docs, weights, block_size=3).collect()
    mix = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert [(row.position, row.slot) for row in mix] == [
        (i, i // 3) for i in range(len(mix))
    ]
    blocks = list(
        earliest_deadline_first(weights, {"a": 300, "b": 16, "c": 23, "d": 23})
    )
    actual = [(row.source, row.block, row.release, row.deadline) for row in mix]
    assert actual == [block for block in blocks for _ in range(3)]
    assert len(rows) == 1095
    assert {(row.slot, row.in_mix) for row in rows if row.source == "e"} == {
        (None, False)
    }


def test_tiny_weight_is_not_dropped_or_rounded_up(spark):
    docs = make_documents(
        spark, [(0, "x", None), *[(i, "x", "a") for i in range(1, 30)]]
    )
    rows = sorted(schedule_mix(docs, {"a": 10 * MAX_CYCLE - 1, None: 1}).collect())
    assert (rows[0].block, rows[0].release, rows[0].deadline) == (0, 0, 10 * MAX_CYCLE)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == 30 and all(row.in_mix for row in rows[1:])


def test_single_row_source_is_included_in_large_mix(spark):
    docs = spark.range(3 * MAX_CYCLE).selectExpr(
        "id AS doc_id", "'x' AS text", "if(id = 0, NULL, 'a') AS source"
    )
    assert (
        schedule_mix(docs, temperature_weights(docs)).filter("in_mix").count()
        == 3 * MAX_CYCLE
    )


def test_schedule_is_independent_of_partitioning(spark):
    docs = corpus(spark, a=60, b=40)
    weights = {"a": 1, "b": 1}
    expected = schedule_mix(docs.coalesce(1), weights).collect()
    assert sorted(expected) == sorted(
        schedule_mix(docs.repartition(5), weights).collect()
    )


def test_blocks_can_be_sized_by_column(spark):
    docs = corpus(spark, a=200, b=200).selectExpr(
        "*", "if(source = 'a', 10, 1) AS n_tokens"
    )
    mix = schedule_mix(docs, {"a": 1, "b": 1}, block_size=20, size="n_tokens").filter(
        "in_mix"
    )
    assert dict(mix.groupBy("source").sum("n_tokens").collect()) == {"a": 220, "b": 200}


def test_tiny_source_does_not_truncate_temperature_weighted_mix(spark):
    weights = dict(
        temperature_weights(corpus(spark, big=890, small=109, tiny=1)).collect()
    )
    assert weights == pytest.approx({"big": 0.8625, "small": 0.13625, "tiny": 0.00125})


def test_keeps_long_tail_and_downsamples_dominant_source(spark):
    docs = corpus(spark, hot=2000, **{f"s{i}": 2 for i in range(2000)})
    mix = (
        schedule_mix(docs, temperature_weights(docs))
        .filter("in_mix")
        .orderBy("slot")
        .collect()
    )
    source_counts = Counter(row.source for row in mix)
    assert (
        source_counts.pop("hot") == pytest.approx(800, abs=1)
        and source_counts.total() == 4000
    )
    assert [row.slot for row in mix] == list(range(len(mix)))
    for row in mix:
        period = 6 if row.source == "hot" else 2400
        assert row.release <= row.slot < row.deadline
        assert abs(row.release - row.block * period) <= 1
        assert abs(row.deadline - (row.block + 1) * period) <= 1


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_dataframe_weights_match_sequential_schedule(
    spark, as_if_large, monkeypatch, width
):
    monkeypatch.setattr(mixing, "SLOTS_PER_SPAN", width)
    weights = {"a": 401, "b": 97, **{f"s{i}": 1 + i % 11 for i in range(30)}}
    sizes = weights | {"a": 500, "s0": 9}
    shares = [(name, weight / 1000) for name, weight in weights.items()]
    weights_df = spark.createDataFrame(shares, "source string, weight double")
    rows = schedule_mix(
        add_conflicting_columns(corpus(spark, other=3, **sizes)), weights_df
    ).collect()
    assert_columns_preserved(rows, "block", "slot", "position")
    mix = sorted((row for row in rows if row.in_mix), key=lambda row: row.slot)
    actual = [
        (row.slot, (row.source, row.block, row.release, row.deadline)) for row in mix
    ]
    assert actual == list(enumerate(earliest_deadline_first(weights, sizes)))
    weighted_rows = [row for row in rows if row.source != "other"]
    assert (
        len({row.slot for row in weighted_rows}) == sum(sizes.values()) == len(rows) - 3
    )
    assert all(row.release <= row.slot < row.deadline for row in weighted_rows)
    assert {(row.slot, row.in_mix) for row in rows if row.source == "other"} == {
        (None, False)
    }


def test_mixing_job_is_fair_and_includes_most_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    schedule_df = jobs.mixing_schedule(spark, data_dir)
    mix = schedule_df.filter("in_mix").orderBy("slot").collect()
    assert [row.slot for row in mix] == list(range(len(mix)))
    weights = {
        name: Fraction(str(weight))
        for name, weight in temperature_weights(docs).collect()
    }
    assert_within_quotas([row.source for row in mix], weights)
    assert schedule_df.count() == docs.count() <= len(mix) / 0.79


def test_schedules_every_edge_case_row(spark):
    rows = schedule_mix(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)),
        {"a": 1, None: 1},
    ).collect()
    assert_columns_preserved(rows, "block", "slot", "position")
    assert len({row.slot for row in rows}) == len(EDGE_CASE_ROWS)
    assert all((row.source == "a") == (row.slot % 2 == 0) for row in rows)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert schedule_mix(docs, temperature_weights(docs)).isEmpty()
