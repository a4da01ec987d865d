"""Tests for exact deduplication and the text index."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm.exact import BucketDirectory, TextIndex, find_exact_duplicates
from starcast.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    generate_edge_case_documents,
    generate_text,
    split_words,
)


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"key_bits": 2, "bucket_bytes": 20_000}],
    ids=["default", "colliding_keys"],
)
def test_edge_cases_match_sql(unruly_documents, odd_dir, options):
    assert_matches_sql(
        find_exact_duplicates(unruly_documents, **options),
        EXACT_DUPLICATES_SQL,
        odd_dir,
    )


def test_query_matches_pairwise_comparison(spark, odd_dir):
    texts = {
        doc_id: text or "" for doc_id, text, _, _ in generate_edge_case_documents()
    }
    normalised = {
        doc_id: "".join(split_words(text)).encode() for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, content in normalised.items():
        duplicate_ids = [
            other_id for other_id in texts if normalised[other_id] == content
        ]
        keep_id = min(
            duplicate_ids, key=lambda other_id: (-len(texts[other_id]), other_id)
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(duplicate_ids),
                doc_id == keep_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert_same_rows(exact_duplicates(spark, odd_dir), expected)


def test_large_index_uses_more_write_tasks_than_shuffle_partitions(
    spark, table, tmp_path
):
    TextIndex(spark, str(tmp_path), bucket_bytes=8000).add(
        table([(n, f"text {n}") for n in range(400)], TEXTS_SCHEMA)
    )
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("*/buckets/bucket=*/part-*")
    )
    assert (
        len(files_per_task) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        and max(files_per_task.values()) <= 8
    )


def test_empty_table(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(table):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "a b"), (5, None), (6, "")]
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]
    assert_same_rows(
        find_exact_duplicates(table(rows, TEXTS_SCHEMA)).drop("text_sha256"), expected
    )


@pytest.mark.parametrize("key_bits", [63, 1], ids=["own_keys", "colliding_keys"])
def test_text_repeated_in_every_batch_is_indexed_once(
    spark, table, configure, tmp_path, key_bits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (n, "every" + " " * (n % 7) + "where" if n % 3 == 0 else f"text {n}")
        for n in range(300)
    ]
    result_df = TextIndex(
        spark, str(tmp_path), bucket_bytes=8000, key_bits=key_bits
    ).add(table(rows, TEXTS_SCHEMA))
    expected = [
        (n, 6, 100, n == 6) if n % 3 == 0 else (n, n, 1, True) for n in range(300)
    ]
    assert_same_rows(result_df.drop("text_sha256"), expected)
    buckets_df = spark.read.parquet(str(next(tmp_path.glob("*/buckets"))))
    assert buckets_df.filter("keep_id = 6").count() == 1


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    expanded = BucketDirectory().split_overfull(
        np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10
    )
    assert expanded.buckets.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    split = expanded.split_overfull(np.array([99, 6, 1, 1, 4, 4, 4, 4]), capacity=10)
    assert split.buckets.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b110,
        0b110,
        0b111,
        0b111,
    ]


def test_persisted_index_deduplicates_incrementally_and_rewrites_only_affected_buckets(
    spark, table, tmp_path
):
    def add_to_index(rows):
        return (
            TextIndex(spark, str(tmp_path), bucket_bytes=8000)
            .add(table(rows, TEXTS_SCHEMA))
            .drop("text_sha256")
        )

    rng = random.Random(1)
    texts = [generate_text(rng, 20) for _ in range(160)]
    add_to_index(list(enumerate(texts[:60])))
    initial_depth = TextIndex(spark, str(tmp_path)).directory().depth
    assert_same_rows(add_to_index([(-1, f"{texts[7]}   ")]), [(-1, 7, 2, False)])
    assert len(list(tmp_path.glob("00000002.*/buckets/bucket=*"))) == 1

    expected = [
        (1000 + n, n, 2 + (n == 7), False) if n < 60 else (1000 + n, 1000 + n, 1, True)
        for n in range(160)
    ]
    assert_same_rows(add_to_index(list(enumerate(texts, 1000))), expected)
    assert TextIndex(spark, str(tmp_path)).directory().depth > initial_depth > 0
    with pytest.raises(ValueError, match="key_bits"):
        TextIndex(spark, str(tmp_path), key_bits=8).add(table([], TEXTS_SCHEMA))
