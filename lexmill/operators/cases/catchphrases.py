"""Analysis of catchphrases (editorial subject labels). Inputs are parsed cases, one row per id."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from lexmill.functions.arrays import select_once
from lexmill.functions.case_fields import catchphrase_label, flatten_catchphrases
from lexmill.functions.text import strip_control_chars, extract_terms
from lexmill.operators.cases.parsing import explode_cleaned_elements
from lexmill.operators.skew import repartition_for_explode, skew_join, shuffle_join
from lexmill.sources.scratch import materialize

SENTENCES_PER_BLOCK = 256


def case_labels() -> Column:
    """Return the sorted, distinct, non-empty catchphrase labels of a parsed case."""
    labels = transform(
        "parts.catchphrase", lambda text: catchphrase_label(strip_control_chars(text))
    )
    return sort_array(array_remove(array_distinct(labels), ""))


def build_label_directory(cases: DataFrame) -> DataFrame:
    """Return each label's case count, use count, most common ``spelling`` and smallest case id."""
    occurrences = explode_cleaned_elements(cases.select("id", "parts"), "catchphrase")
    occurrences = occurrences.select(
        "id", "text", select_once(label=catchphrase_label("text"))
    )
    occurrences = materialize(occurrences.filter(col("label") != ""))
    label_stats = occurrences.groupBy("label").agg(
        count_distinct("id").alias("n_cases"),
        count("*").alias("n_uses"),
        F.min("id").alias("first_id"),
    )
    spellings = (
        occurrences.groupBy("label", "text")
        .count()
        .groupBy("label")
        .agg(min_by("text", struct(-col("count"), "text")).alias("spelling"))
    )
    directory = label_stats.join(spellings, "label")
    return directory.select("label", "n_cases", "n_uses", "spelling", "first_id")


def find_best_sentences(cases: DataFrame) -> DataFrame:
    """For each catchphrase, find the earliest sentence in its case with the most matching terms.

    A catchphrase is joined only to sentences that share a term with it, and all other sentence
    terms are dropped before the shuffle. Long cases are split into blocks to match in parallel.
    """
    cases = materialize(cases.select("id", "parts"))
    blocks = sequence(lit(0), floor(F.size("parts.sentence") / SENTENCES_PER_BLOCK))
    phrase_terms = (
        explode_cleaned_elements(cases.withColumn("block", blocks), "catchphrase")
        .select(
            "id",
            "catchphrase_no",
            "block",
            select_once(terms=array_distinct(extract_terms("text"))),
        )
        .select("*", F.size("terms").alias("n_terms"), explode("terms").alias("term"))
        .withColumn("block", explode("block"))
    )
    cases_with_terms = cases.select(
        "*",
        select_once(
            wanted=extract_terms(flatten_catchphrases(col("parts.catchphrase")))
        ),
    )
    sentence_terms = explode_cleaned_elements(cases_with_terms, "sentence").select(
        "id",
        "sentence_no",
        floor(col("sentence_no") / SENTENCES_PER_BLOCK).alias("block"),
        explode(array_intersect("wanted", extract_terms("text"))).alias("term"),
    )
    phrase_keys = ["id", "catchphrase_no", "n_terms"]
    join_keys = ["id", "block", "term"]
    return (
        shuffle_join(
            repartition_for_explode(phrase_terms, *join_keys),
            sentence_terms,
            join_keys,
            "left",
        )
        .groupBy(*phrase_keys, "sentence_no")
        .agg(count("sentence_no").cast("int").alias("matched"))
        .groupBy(*phrase_keys)
        .agg(
            F.max("matched").alias("matched_terms"),
            F.min(struct(-col("matched"), "sentence_no"))["sentence_no"].alias(
                "sentence_no"
            ),
        )
    )


def find_frequent_itemsets(
    cases: DataFrame, max_size: int, min_cases: int, min_support: Fraction
) -> DataFrame:
    """Find itemsets of two to ``max_size`` labels that meet both ``min_cases`` and ``min_support``.

    As in Apriori, itemsets grow one label at a time, and only from two frequent itemsets that
    differ in their last label. FP-growth has no size limit, so three cases sharing forty labels
    would make it enumerate 2**40 itemsets. Cases with identical labels form one weighted basket.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    baskets = materialize(
        cases.select(select_once(labels=case_labels()))
        .filter(F.size("labels") > 0)
        .groupBy("labels")
        .agg(count("*").alias("weight"))
        .withColumn("basket", monotonically_increasing_id())
    )
    n_labelled_cases = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_cases, math.ceil(n_labelled_cases * min_support))

    itemset_cols, levels = ["head", "last"], []
    candidates = baskets.select(
        "basket", "weight", lit("").alias("head"), explode("labels").alias("last")
    )
    for size in range(1, max_size + 1):
        counts = candidates.groupBy(*itemset_cols).agg(F.sum("weight").alias("n_cases"))
        frequent = materialize(counts.filter(col("n_cases") >= min_count))
        levels.append(frequent.withColumn("size", lit(size)))
        if size < max_size:
            candidates = _generate_candidates(
                skew_join(
                    candidates, frequent, itemset_cols, "left_semi", weight="n_cases"
                )
            )
    return reduce(DataFrame.unionByName, levels[1:]).select(
        concat(*itemset_cols).alias("labels"),
        "size",
        "n_cases",
        (col("n_cases") / n_labelled_cases).alias("support"),
    )


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Extend each basket's frequent itemsets into candidates with one more label."""
    prefix_groups = (
        frequent_itemsets.groupBy("basket", "weight", "head")
        .agg(sort_array(collect_list("last")).alias("lasts"))
        .filter(F.size("lasts") > 1)
    )
    following_labels = F.slice("lasts", col("place") + 2, F.size("lasts"))
    return (
        materialize(prefix_groups)
        .select("*", posexplode("lasts").alias("place", "label"))
        .select(
            "basket",
            "weight",
            concat("head", "label", lit("|")).alias("head"),
            explode(following_labels).alias("last"),
        )
    )
