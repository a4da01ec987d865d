"""Audit how document filters overlap and what each would remove under every filter order.

All filters are evaluated once per document, producing a bitmask with one bit per failed filter. Document counts per
mask are additive across tasks, batches and days, and all metrics for every order are derived from them.

    counts = count_by_mask(compute_failure_masks(documents), labels)
    report = audit_filter_orders(counts)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    instr,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from starcast.llm import bloom
from starcast.llm.inputs import deduplicate_by_id
from starcast.llm.words import WORD_PATTERN
from starcast.operators.joins import with_membership_flag
from starcast.storage.scratch import materialize_counted

# A predicate on a text column that is true when the text fails the filter.
Filter = Callable[[Column], Column]

# The report has one row per order and step, which is 35,280 rows per `part` at this limit.
MAX_FILTERS = 7


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def is_short(text: Column) -> Column:
    """Flag texts with fewer than 50 words."""
    return size(_words(text)) < 50


def is_repetitive(text: Column) -> Column:
    """Flag texts whose distinct-word ratio (case-sensitive) is below 65%."""
    return 100 * size(array_distinct(_words(text))).cast("long") < 65 * size(
        _words(text)
    ).cast("long")


def is_shouting(text: Column) -> Column:
    """Flag texts in which more than 5% of characters are uppercase ASCII letters."""
    return 100 * regexp_count(text, lit("[A-Z]")).cast("long") > 5 * length(text).cast(
        "long"
    )


def has_symbols(text: Column) -> Column:
    """Flag texts containing any symbol typical of markup or spam."""
    return text.rlike(r"[#$%&*|]")


# Each filter has a one-letter code. The duplicate filter comes last and rejects duplicates of a text with a smaller id.
TEXT_FILTERS = {"A": is_short, "B": is_repetitive, "C": is_shouting, "D": has_symbols}
DUPLICATE_FILTER = "E"


def compute_failure_masks(
    documents: DataFrame,
    filters: Mapping[str, Filter] = TEXT_FILTERS,
    group_col: str = "source",
) -> DataFrame:
    """Return each document's `doc_id`, `part` (from `group_col`) and failure `mask`.

    Bit i is set if the document fails filter i, and the bit after the last filter marks duplicates. A duplicate is
    byte-identical to a document with a smaller id in any `part`, regardless of which other filters either fails.

    A null text or `part` is treated as empty, and a null filter result counts as a pass. Texts are never truncated,
    other columns are ignored, and ids are handled as in `deduplicate_by_id`. Empty input gives an empty result.
    """
    text, group_key = (
        coalesce(col(name).cast("string"), lit("")) for name in ("text", group_col)
    )
    df = deduplicate_by_id(
        documents.select(
            col("doc_id").cast("long"), text.alias("text"), group_key.alias("part")
        )
    )

    def to_bit(condition: Column, position: int) -> Column:
        return coalesce(condition.cast("int"), lit(0)) * 2**position

    mask = sum(
        (
            to_bit(predicate(col("text")), i)
            for i, predicate in enumerate(filters.values())
        ),
        lit(0),
    )
    key = bloom.text_key("text").alias("key")
    masks, n_documents = materialize_counted(
        df.select("doc_id", "part", mask.alias("mask"), key)
    )
    flagged = with_membership_flag(
        masks, bloom.find_duplicate_ids(df, masks, n_documents), "is_copy"
    )
    return flagged.select(
        "doc_id",
        "part",
        (col("mask") + to_bit(col("is_copy"), len(filters))).alias("mask"),
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total (`n_documents`), good (`n_good`) and toxic (`n_toxic`) documents per `part` and `mask`.

    A document is good if any of its `labels` has `quality` 1, and toxic if any has `toxic` 1. It may be unlabelled.
    """
    doc_labels = labels.filter(col("doc_id").isNotNull()).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("bad"),
    )
    return (
        masks.join(doc_labels.hint("shuffle_hash"), "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("n_documents"),
            count_if("good").alias("n_good"),
            count_if("bad").alias("n_toxic"),
        )
    )


def audit_filter_orders(
    counts: DataFrame, filter_codes: Sequence[str] = (*TEXT_FILTERS, DUPLICATE_FILTER)
) -> DataFrame:
    """Return document counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    - `kept`: remaining after the step. `removed`: dropped by it, including `good_lost` and `toxic_lost`.
    - `redundant`: fail the step's filter but were removed earlier. `unique_fails`: fail only this filter.
    - `shapley`: removed by this filter, summed over all orders. Each filter that a document fails comes first
      in an equal share of the orders.

    Args:
        counts: Output of `count_by_mask`, or a union of several such outputs.
        filter_codes: The one-letter code for each mask bit, least significant first.
    """
    codes = "".join(filter_codes)
    if (
        not 0 < len(filter_codes) == len(codes) == len(set(codes)) <= MAX_FILTERS
        or not codes.isalnum()
    ):
        raise ValueError(
            f"the filters need a letter each, and there can be at most {MAX_FILTERS}"
        )

    def code_to_bit(code: Column) -> Column:
        return F.pow(2, instr(lit(codes), code) - 1).cast("int")

    orders = split(lit(" ".join(map("".join, permutations(codes)))), " ")
    bits = transform(split("filter_order", ""), code_to_bit)
    steps = (
        counts.repartition("part")
        .withColumn("filter_order", explode(orders))
        .select("*", bits.alias("bits"))
        .select("*", posexplode("bits").alias("n_before", "bit"))
    )
    mask = col("mask")
    prior_bits = aggregate(
        F.slice("bits", 1, col("n_before")), lit(0), lambda acc, x: acc + x
    )
    fails = mask.bitwiseAND(col("bit")) != 0
    already_removed = mask.bitwiseAND(prior_bits) != 0
    n_orders_first = (math.factorial(len(codes)) / bit_count(mask)).cast("long")

    def sum_if(condition: Column, value: Column = col("n_documents")) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return steps.groupBy(
        "part", "filter_order", (col("n_before") + 1).alias("step")
    ).agg(
        sum_if(~fails & ~already_removed).alias("kept"),
        sum_if(fails & ~already_removed).alias("removed"),
        sum_if(fails & already_removed).alias("redundant"),
        sum_if(mask == col("bit")).alias("unique_fails"),
        sum_if(fails & ~already_removed, col("n_good")).alias("good_lost"),
        sum_if(fails & ~already_removed, col("n_toxic")).alias("toxic_lost"),
        sum_if(fails, col("n_documents") * n_orders_first).alias("shapley"),
    )
