"""Test anchor-based substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import sha2

from starcast.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from starcast.llm.substrings import remove_repeats
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import COLLIDING_WORDS, TEXTS_SCHEMA, split_words


def brute_force_substring_dedup(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(zip(words_by_doc, ngrams_by_doc)):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for index, word in enumerate(words) if index not in removed
        ), len(words), len(removed)


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_passages(spark, sample_dir), REPEATED_PASSAGES_SQL, sample_dir
    )


def test_edge_cases_match_sql(unruly_documents, odd_dir):
    deduped_df = remove_repeats(unruly_documents).withColumn(
        "kept_sha256", sha2("text", 256)
    )
    assert_matches_sql(
        deduped_df.drop("text", "repeats"), REPEATED_PASSAGES_SQL, odd_dir
    )


def test_empty_table(no_documents):
    assert remove_repeats(no_documents).collect() == []


@pytest.mark.parametrize("window", [1, 8, 9])
def test_random_texts_match_brute_force_with_many_buckets(table, monkeypatch, window):
    monkeypatch.setattr("starcast.llm.recurrence.BUCKET_MARKS", 100)
    rng = random.Random(window)
    vocabulary = [f"w{n}" for n in range(3 if window > 1 else 3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(50)]
    deduped_df = remove_repeats(table(list(enumerate(texts)), TEXTS_SCHEMA), window)
    assert_same_rows(
        deduped_df.drop("repeats"), brute_force_substring_dedup(texts, window)
    )


def test_detects_only_repeats_of_at_least_window_length_at_any_offset(table):
    def make_text(variant, shift, size):
        unique_words = [
            f"{variant}-{shift}-{size}-{n}" for n in range(shift * variant % 18 + 1)
        ]
        return " ".join(
            [
                *unique_words[1:],
                *(f"shared-{shift}-{size}-{n}" for n in range(size)),
                unique_words[0],
            ]
        )

    cases = [
        (variant, shift, size)
        for variant in (1, 7)
        for shift in range(18)
        for size in (34, 35, 60)
    ]
    deduped_df = remove_repeats(
        table(
            [(doc_id, make_text(*case)) for doc_id, case in enumerate(cases)],
            TEXTS_SCHEMA,
        )
    )
    for row in deduped_df.collect():
        variant, shift, size = cases[row.doc_id]
        assert list(map(tuple, row.repeats)) == [
            (shift * variant % 18, shift * variant % 18 + size)
        ] * (size >= 35)


def test_hash_collisions_do_not_cause_false_positives(table):
    texts = [
        " ".join([*map(str, range(20)), word, *map(str, range(20, 60))])
        for word in COLLIDING_WORDS
    ]
    deduped_df = remove_repeats(table(list(enumerate(texts)), TEXTS_SCHEMA))
    assert_same_rows(deduped_df.drop("repeats"), brute_force_substring_dedup(texts, 35))
