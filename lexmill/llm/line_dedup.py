"""Deduplicate runs of lines across a corpus, using a suffix array over line ids.

Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
returns. Blank lines neither start nor break a run. A run must have at least ``min_lines`` lines and
``min_chars`` characters, so a short line that repeats by chance is kept unless it is part of a
longer duplicate.

A line is boilerplate if it appears in at least ``boilerplate_share`` of the non-blank documents and
in at least ``boilerplate_docs`` documents. Its later occurrences are removed regardless of length,
unless ``min_lines`` rules out single lines.

If the shortest qualifying run starting at a line has occurred before, in an earlier document or
earlier in the same one, the duplicate extends for as long as it matches that first occurrence.
Documents are ordered by id, nulls last, with ties broken by a hash of the text. The first
occurrence of every line is always kept. Rows with the same id and text count as one document and
are cleaned identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lexmill.functions.arrays import fingerprint, bind_once
from lexmill.llm.columns import document_key, unique_column_name
from lexmill.llm.suffix_array import find_repeated_prefixes, build_suffix_array
from lexmill.operators.skew import skew_join, shuffle_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize, release

TRIM_CHARS = " \t\r"


def _explode_nonblank_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return one row per non-blank line. ``number`` indexes these, and ``line_no`` all lines."""
    line_structs = transform(
        transform(split(text, "\n"), lambda line: btrim(line, lit(TRIM_CHARS))),
        lambda line, line_no: struct(
            line_no.alias("line_no"),
            length(line).alias("chars"),
            fingerprint(line).alias("hash"),
        ),
    )
    nonblank_lines = F.filter(line_structs, lambda line: line["chars"] > 0)
    return (
        docs.select(
            document_key(doc_id, text).alias("doc"), nonblank_lines.alias("lines")
        )
        .select("doc", posexplode_outer("lines").alias("number", "line"))
        .filter(col("number").isNotNull())
        .select("doc", "number", "line.line_no", "line.chars", "line.hash.*")
    )


def _find_repeated_lines(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return contiguous segments of repeated lines as input sequences for the suffix array.

    A repeated run cannot contain a unique line, so most lines never need to be sorted.
    ``depth`` is the length of the shortest qualifying run starting at a line.
    """
    repeated_hashes = lines.groupBy("high", "low").count().filter(col("count") > 1)
    line_ids = materialize(
        repeated_hashes.sortWithinPartitions("high", "low").withColumn(
            "symbol", monotonically_increasing_id()
        )
    )
    doc_window = Window.partitionBy("doc").orderBy("number")
    segment_window = Window.partitionBy("doc", "stretch")
    remaining_lines = F.max("number").over(segment_window) - col("number") + 1
    remaining_chars = F.max(col("offset") + col("chars")).over(segment_window) - col(
        "offset"
    )
    required_lines = count("*").over(
        segment_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    depth = when(remaining_chars >= min_chars, required_lines).otherwise(
        remaining_lines + 1
    )
    repeated_lines = materialize(
        skew_join(lines, line_ids, ["high", "low"], weight="count")
        .select("doc", "number", "line_no", "chars", "symbol")
        .distinct()
        .repartitionByRange("doc")
        .withColumns(
            {
                "stretch": col("number") - row_number().over(doc_window),
                "offset": F.sum("chars").over(doc_window) - col("chars"),
            }
        )
        .withColumns(
            {"remaining": remaining_lines, "depth": greatest(depth, lit(min_lines))}
        )
        .sortWithinPartitions("doc", "number")
        .withColumn("at", monotonically_increasing_id())
        .select("at", "symbol", "remaining", "depth", "doc", "line_no")
    )
    release(line_ids)
    return repeated_lines


def _find_boilerplate_duplicates(
    repeated_lines: DataFrame, min_docs: float
) -> DataFrame:
    """Return ``(at, length)`` for duplicates of short lines in at least ``min_docs`` documents."""
    short_lines = repeated_lines.filter(col("depth") > 1)
    boilerplate = materialize(
        short_lines.groupBy("symbol")
        .agg(
            F.min("at").alias("original"),
            count("*").alias("count"),
            count_distinct("doc").alias("n_docs"),
        )
        .filter(col("n_docs") >= min_docs)
    )
    occurrences = skew_join(
        short_lines.select("at", "symbol"), boilerplate, ["symbol"], weight="count"
    )
    return occurrences.filter(col("at") > col("original")).select(
        "at", lit(1).alias("length")
    )


def _find_duplicate_runs(
    docs: DataFrame,
    min_lines: int,
    min_chars: int,
    doc_id: str,
    text: str,
    boilerplate_share: float,
    boilerplate_docs: int,
) -> DataFrame:
    """Return ``(doc, first_line, last_line)`` per duplicate run, merging overlapping duplicates."""
    require_positive(
        min_lines=min_lines, min_chars=min_chars, boilerplate_docs=boilerplate_docs
    )
    if not 0 <= boilerplate_share <= 1:
        raise ValueError("boilerplate_share must be from 0 to 1")
    lines = materialize(_explode_nonblank_lines(docs, doc_id, text))
    repeated_lines = _find_repeated_lines(lines, min_lines, min_chars)
    n_docs = lines.filter(col("number") == 0).select("doc").distinct().count()
    release(lines)
    duplicates = find_repeated_prefixes(
        build_suffix_array(repeated_lines).join(
            repeated_lines.select("at", "depth"), "at"
        )
    )
    if min_lines == 1:
        boilerplate = _find_boilerplate_duplicates(
            repeated_lines, max(boilerplate_docs, boilerplate_share * n_docs)
        )
        combined = duplicates.select("at", "length").unionByName(boilerplate)
        duplicates = combined.groupBy("at").agg(F.max("length").alias("length"))

    position = col("at")
    doc_window = Window.partitionBy("doc").orderBy("at")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = coalesce(
        F.max(position + col("length")).over(preceding_window) > position, lit(False)
    )
    return (
        repeated_lines.select("at", "doc", "line_no")
        .join(duplicates, "at", "left")
        .withColumn("continues", continues_run)
        .filter(col("continues") | col("length").isNotNull())
        .withColumn("run", F.max(when(~col("continues"), position)).over(doc_window))
        .groupBy("doc", "run")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .drop("run")
    )


def find_duplicate_line_runs(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    boilerplate_share: float = 0.001,
    boilerplate_docs: int = 10,
) -> DataFrame:
    """Return ``(doc_id, first_line, last_line)`` per maximal duplicate run. Lines are 0-indexed."""
    runs = _find_duplicate_runs(
        docs, min_lines, min_chars, doc_id, text, boilerplate_share, boilerplate_docs
    )
    return runs.select(col("doc.id").alias("doc_id"), "first_line", "last_line")


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    starts = array_prepend(transform(runs, lambda run: run["last_line"] + 1), 0)
    ends = array_append(runs["first_line"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")


def drop_duplicate_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    boilerplate_share: float = 0.001,
    boilerplate_docs: int = 10,
) -> DataFrame:
    """Remove duplicate runs of lines from each row's text and add ``n_deleted_lines``.

    All rows are kept. Blank lines inside a run are removed with it. A fully duplicated text becomes
    empty; null and empty texts are unchanged. Runs are matched in full, regardless of length.
    Empty input gives empty output.
    """
    key_col = unique_column_name(docs, "doc")
    runs_col = unique_column_name(docs, "runs")
    runs_by_doc = materialize(
        _find_duplicate_runs(
            docs,
            min_lines,
            min_chars,
            doc_id,
            text,
            boilerplate_share,
            boilerplate_docs,
        )
        .groupBy(col("doc").alias(key_col))
        .agg(
            array_sort(collect_list(struct("first_line", "last_line"))).alias(runs_col)
        )
    )
    cleaned_text = bind_once(
        split(text, "\n"), lambda lines: _remove_line_runs(lines, col(runs_col))
    )
    n_deleted = aggregate(
        runs_col,
        lit(0),
        lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
    )
    output_columns = {
        text: when(col(runs_col).isNull(), col(text)).otherwise(cleaned_text),
        "n_deleted_lines": coalesce(n_deleted, lit(0)),
    }
    keyed_docs = docs.withColumn(key_col, document_key(doc_id, text))
    return (
        shuffle_join(keyed_docs, runs_by_doc, [key_col], "left")
        .withColumns(output_columns)
        .drop(key_col, runs_col)
    )
