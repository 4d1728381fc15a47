"""Mine maximal frequent phrases of arbitrary length.

A frequent phrase is *maximal* if extending it by one token on either side never gives another
frequent phrase. Most are short and are found in a single shuffle, by sorting the positions that
share a leading bigram. Longer phrases, and those whose leading bigram is a hot key, are found by
prefix doubling. Each pass covers the lengths from ``width`` to ``2 * width`` and then doubles the
width, so a phrase of L tokens takes log2(L) passes.

The passes never build the phrase text. Each line stores a fingerprint of every run of ``width``
tokens, and a phrase is identified by its first and last run (Karp, Miller and Rosenberg, 1972). A
position advances to the next pass only while a maximal phrase can still start there, so interior
positions of long repeated boilerplate are pruned early and its cost is linear in its length.

Narrow passes test every length. Wide passes test only the doubled width, and positions that do not
advance find their length with a coarse-to-fine search. Even a line that repeats a single word
therefore produces only a logarithmic number of rows per position.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sequence,
    shiftright,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from lexmill.functions.arrays import fingerprint, index_range, select_once
from lexmill.functions.text import ngram_at
from lexmill.operators.corpus.gathering import partition_occurrences
from lexmill.operators.corpus.ngrams import (
    frequent,
    filter_by_min_tokens,
    leading_bigram,
    tokenize_lines,
)
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize, release

SHORT_WIDTH = 8
WIDE_WIDTH = 32
STEPS_PER_SEARCH = 24

POSITION_COLUMNS = ["line", "width", "start"]


def maximal_phrases(texts: DataFrame, min_count: int) -> DataFrame:
    """Return ``(phrase, n_tokens, freq, n_sources)`` for maximal phrases of two or more tokens."""
    require_positive(min_count=min_count)
    lines = filter_by_min_tokens(tokenize_lines(texts.select("source", "text")), 2)
    lines = materialize(lines.withColumn("line", monotonically_increasing_id()))

    size_bytes = octet_length(array_join("tokens", " "))
    partitioned, skewed = partition_occurrences(
        lines, size_bytes, _explode_short_runs, leading_bigram("run"), growth=4
    )
    short_phrases = materialize(
        _find_short_phrases(_find_frequent_prefixes(partitioned, min_count), min_count)
    )
    extendable = short_phrases.filter(col("n_tokens") == SHORT_WIDTH).select(
        "line", "start"
    )

    width, results, wide_passes = 2, [], []
    if skewed is not None:
        while width < SHORT_WIDTH:
            candidate_lines = _materialize_candidate_lines(lines, skewed, width)
            phrases, matches = _run_width_pass(candidate_lines, width, min_count)
            matches = materialize(matches)
            release(phrases, candidate_lines)
            width *= 2
            results.append(matches.filter(col("n_tokens") < width))
            skewed = matches.filter(col("n_tokens") == width)
        extendable = extendable.union(skewed.select("line", "start"))

    width = SHORT_WIDTH
    candidate_lines = _materialize_candidate_lines(lines, extendable, SHORT_WIDTH)
    while not results or not candidate_lines.isEmpty():
        phrases, matches = _run_width_pass(candidate_lines, width, min_count)
        if width < WIDE_WIDTH:
            matches = materialize(matches)
            results.append(matches.filter(col("n_tokens") < 2 * width))
            to_release = [phrases, candidate_lines]
        else:
            wide_passes.append(candidate_lines)
            to_release = [phrases]
        extendable = matches.filter(col("n_tokens") == 2 * width)
        starts = extendable.groupBy("line").agg(collect_list("start").alias("starts"))
        doubled_cols = {
            "runs": _double_run_width(col("runs"), width),
            "width": lit(2 * width),
        }
        remaining_lines = candidate_lines.drop("starts").join(starts, "line")
        candidate_lines = materialize(remaining_lines.withColumns(doubled_cols))
        release(*to_release)
        width *= 2
    if wide_passes:
        wide_lines = reduce(DataFrame.unionByName, wide_passes)
        results.append(_search_lengths(wide_lines, width // 2, min_count))
    resolved = _resolve_phrase_text(reduce(DataFrame.unionByName, results), lines)
    return (
        short_phrases.filter(col("n_tokens") < SHORT_WIDTH)
        .select(*resolved.columns)
        .union(resolved)
    )


def _explode_short_runs(lines: DataFrame) -> DataFrame:
    """Return each position with the token ``before`` it and a ``run`` of up to ``SHORT_WIDTH`` tokens.

    Every token is followed by a space so that runs with a common token prefix sort contiguously.
    """
    start = col("start")
    return lines.withColumn("start", explode(index_range(size("tokens") - 1))).select(
        "source",
        "line",
        "start",
        get("tokens", start - 1).alias("before"),
        concat(ngram_at("tokens", start, SHORT_WIDTH), lit(" ")).alias("run"),
    )


def _find_frequent_prefixes(runs: DataFrame, min_count: int) -> DataFrame:
    """Keep the runs that have a frequent prefix and add the longest one as ``phrase``.

    In sorted order, a prefix is frequent if a run shares it with the run ``min_count - 1`` rows
    later, because all the runs in between then share it too.
    """
    sorted_window = Window.partitionBy("key", "pair").orderBy("run")
    running_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def length_if_frequent(n: int) -> Column:
        shares_prefix = col("ahead").startswith(
            concat(substring_index("run", " ", n), lit(" "))
        )
        last_match_row = F.max(when(shares_prefix, col("row"))).over(running_window)
        return when(col("row") - last_match_row < min_count, n)

    lead_run = lead("run", min_count - 1).over(sorted_window)
    return (
        runs.withColumn("pair", leading_bigram("run"))
        .withColumn("key", xxhash64("pair"))
        .withColumns({"row": row_number().over(sorted_window), "ahead": lead_run})
        .withColumn(
            "n_tokens", greatest(*map(length_if_frequent, range(2, SHORT_WIDTH + 1)))
        )
        .filter(col("n_tokens").isNotNull())
        .withColumn("phrase", expr("substring_index(run, ' ', n_tokens) || ' '"))
    )


def _find_short_phrases(prefixes: DataFrame, min_count: int) -> DataFrame:
    """Find maximal phrases under ``SHORT_WIDTH`` tokens and candidate positions for longer ones."""
    phrase = col("phrase")
    is_full_width = col("n_tokens") == SHORT_WIDTH
    sorted_window = Window.partitionBy("key", "pair").orderBy("phrase", "before")
    phrase_window = Window.partitionBy("key", "pair", "phrase")

    def equals_lagged(name: str) -> Column:
        return lag(name, min_count - 1).over(sorted_window) == col(name)

    next_phrase = lead("phrase").over(sorted_window)
    flags = {
        "saturated": equals_lagged("phrase") & equals_lagged("before"),
        "extended": next_phrase.startswith(phrase) & (next_phrase != phrase),
    }
    n_saturated, n_extended = (count_if(name).over(phrase_window) for name in flags)
    is_extendable = count("*").over(phrase_window) - n_saturated >= min_count
    position_cols = [
        when(is_full_width, col(name)).alias(name) for name in ("line", "start")
    ]
    return (
        prefixes.withColumns(flags)
        .withColumn(
            "promising",
            when(is_full_width, is_extendable).otherwise(n_saturated + n_extended == 0),
        )
        .filter("promising")
        .groupBy("pair", rtrim(phrase).alias("phrase"), "n_tokens", *position_cols)
        .agg(
            count("*").alias("freq"),
            count_distinct(struct("source")).alias("n_sources"),
        )
        .drop("pair")
    )


def _materialize_candidate_lines(
    lines: DataFrame, positions: DataFrame, width: int
) -> DataFrame:
    """Materialize the lines in ``positions`` with their ``starts`` and ``width``-token ``runs``."""
    starts = positions.groupBy("line").agg(collect_list("start").alias("starts"))
    candidates = lines.join(starts, "line").withColumn("width", lit(width))
    base_cols, runs_col = candidates.columns, "tokens"
    for level in range(int(math.log2(width))):
        candidates = candidates.select(
            *base_cols, select_once(runs=_double_run_width(col(runs_col), 2**level))
        )
        runs_col = "runs"
    return materialize(candidates)


def _run_width_pass(
    candidate_lines: DataFrame, width: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return one pass's materialized frequent phrases and its maximal or extendable occurrences."""
    min_length = width if width < WIDE_WIDTH else 2 * width
    length_range = {"shortest": lit(min_length), "longest": lit(2 * width)}
    occurrences = _expand_length_ranges(
        _explode_candidate_positions(candidate_lines).withColumns(length_range)
    )
    phrases = _find_frequent_phrases(occurrences, min_count)
    return phrases, _filter_phrase_occurrences(
        occurrences, _filter_maximal_or_extendable(phrases, min_count)
    )


def _double_run_width(runs: Column, width: int) -> Column:
    """Combine a line's fingerprints of ``width`` tokens into fingerprints of ``2 * width``."""
    return transform(
        index_range(size(runs) - width), lambda i: fingerprint(runs[i], runs[i + width])
    )


def _explode_candidate_positions(candidate_lines: DataFrame) -> DataFrame:
    return candidate_lines.withColumn("start", explode("starts"))


def _search_lengths(wide_lines: DataFrame, max_width: int, min_count: int) -> DataFrame:
    """Find the occurrences of maximal phrases at the positions where the wide passes stopped.

    Each position narrows its length range to the last step at which its phrase is frequent, so all
    occurrences of a maximal phrase stay in the same range. A prefix of a longer phrase can appear
    maximal once the longer occurrences have moved to another range, so candidates are verified by
    recounting them over all positions.
    """

    def expand_ranges(ranges: DataFrame) -> DataFrame:
        range_list = collect_list(struct("start", "shortest", "longest")).alias(
            "ranges"
        )
        lines_with_ranges = wide_lines.join(
            ranges.groupBy("line", "width").agg(range_list), ["line", "width"]
        )
        return _expand_length_ranges(
            materialize(lines_with_ranges).select("*", inline("ranges"))
        )

    width, length = col("width"), col("n_tokens")
    all_positions = _explode_candidate_positions(wide_lines).select(
        *POSITION_COLUMNS, get("runs", "start").alias("root")
    )
    advanced_positions = all_positions.withColumn("width", shiftright(width, 1))
    full_range = {"shortest": width, "longest": 2 * width - 1}
    occurrences = expand_ranges(
        all_positions.join(
            advanced_positions, POSITION_COLUMNS, "left_anti"
        ).withColumns(full_range)
    )
    span = max_width
    while span > STEPS_PER_SEARCH:
        matches = _filter_phrase_occurrences(
            occurrences, _find_frequent_phrases(occurrences, min_count), "step_end"
        )
        new_bounds = F.max(length).alias("shortest"), F.max("step_end").alias("longest")
        occurrences = expand_ranges(matches.groupBy(*POSITION_COLUMNS).agg(*new_bounds))
        span = math.ceil(span / STEPS_PER_SEARCH)
    candidates = _filter_maximal_or_extendable(
        _find_frequent_phrases(occurrences, min_count), min_count
    )

    lengths = (
        _filter_phrase_occurrences(occurrences, candidates, "root")
        .select("root", length)
        .distinct()
    )
    root_matches = skew_join(all_positions, materialize(lengths), ["root"])
    occurrences = expand_ranges(
        root_matches.withColumns({"shortest": length, "longest": length})
    )
    total_counts = occurrences.groupBy("key").agg(count("*").alias("freq"))
    return _filter_phrase_occurrences(
        occurrences, materialize(candidates.join(total_counts, ["key", "freq"]))
    )


def _expand_length_ranges(ranges: DataFrame) -> DataFrame:
    """Return one row per position and length, in equal steps from ``shortest`` to ``longest``.

    Each row has the fingerprints of the phrase (``key``), its first run (``root``) and the phrase
    without its last token (``stem``), plus the preceding token (``before``) and the last length
    before the next step (``step_end``).
    """
    start = col("start")
    width = col("width")
    length = col("n_tokens")
    n_lengths = col("longest") - col("shortest") + 1
    step = (
        when(width < WIDE_WIDTH, 1)
        .otherwise(ceil(n_lengths / STEPS_PER_SEARCH))
        .cast("int")
    )
    max_length = least("longest", size("tokens") - start)

    def phrase_key(n_tokens: Column) -> Column:
        return fingerprint(
            n_tokens, get("runs", start), get("runs", start + n_tokens - width)
        )

    return (
        ranges.filter(col("shortest") <= max_length)
        .withColumn("n_tokens", explode(sequence("shortest", max_length, step)))
        .select(
            *POSITION_COLUMNS,
            "source",
            "n_tokens",
            phrase_key(length).alias("key"),
            get("runs", start).alias("root"),
            when(length > width, phrase_key(length - 1)).alias("stem"),
            get("tokens", start - 1).alias("before"),
            least(length + step - 1, "longest").alias("step_end"),
        )
    )


def _filter_phrase_occurrences(
    occurrences: DataFrame, phrases: DataFrame, *extra_cols: str
) -> DataFrame:
    projected = occurrences.select(
        "key", *POSITION_COLUMNS, "source", "n_tokens", *extra_cols
    )
    return skew_join(
        projected, phrases.select("key", "freq"), ["key"], "left_semi", weight="freq"
    )


def _find_frequent_phrases(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Materialize the frequent phrases, flagging frequent left extensions in ``grows_left``.

    A maximal phrase follows any given token fewer than ``min_count`` times. Under that constraint,
    ``room`` is an upper bound on the frequency of a phrase that has this one as a prefix.
    """
    phrase_cols = ["key", "stem", "width", "n_tokens"]
    is_left_extension = col("before").isNotNull() & (col("count") >= min_count)
    counts = (
        occurrences.groupBy(*phrase_cols, "before")
        .count()
        .groupBy(*phrase_cols)
        .agg(
            F.sum("count").alias("freq"),
            bool_or(is_left_extension).alias("grows_left"),
            F.sum(when(is_left_extension, min_count - 1).otherwise(col("count"))).alias(
                "room"
            ),
        )
    )
    return materialize(frequent(counts, min_count))


def _filter_maximal_or_extendable(phrases: DataFrame, min_count: int) -> DataFrame:
    """Keep maximal phrases under ``2 * width`` tokens and candidate prefixes of longer ones."""
    is_doubled = col("n_tokens") == 2 * col("width")
    is_candidate = when(is_doubled, col("room") >= min_count).otherwise(
        ~col("grows_left")
    )
    right_extendable = phrases.select(col("stem").alias("key")).distinct()
    return (
        phrases.filter(is_candidate)
        .join(right_extendable, "key", "left_anti")
        .select("key", "freq")
    )


def _resolve_phrase_text(matches: DataFrame, lines: DataFrame) -> DataFrame:
    per_source = matches.groupBy("key", "n_tokens", "source").agg(
        count("*").alias("freq"), F.min(struct("line", "start")).alias("place")
    )
    phrases = per_source.groupBy("key", "n_tokens").agg(
        F.sum("freq").alias("freq"),
        count("*").alias("n_sources"),
        F.min("place").alias("place"),
    )
    phrase = ngram_at("tokens", col("start"), col("n_tokens")).alias("phrase")
    return (
        phrases.select("*", "place.*")
        .join(lines, "line")
        .select(phrase, "n_tokens", "freq", "n_sources")
    )
