"""Tests that the sketch join finds the same connected components as brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.jaccard import near_duplicate_components
from starcast.llm.parity import (
    ShingleSets,
    build_banded_sketches,
    build_bit_sketches,
    merge_similar_components,
)
from starcast.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from starcast.llm.words import Words
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    COLLIDING_WORDS,
    TEXTS_SCHEMA,
    apply_random_edits,
    fold_case,
    generate_text,
    split_words,
)


def brute_force_clusters(texts, width, percent):
    tokenized = [split_words(fold_case(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(bool(words), len(words) - width + 1))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def generate_borderline_texts(seed):
    """Generate edit chains and clusters near the threshold, shared boilerplate, and sizes around band boundaries."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 120)]
    boilerplate = generate_text(rng, 60)
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    for size, n_variants in ((9, 10), (20, 15), (68, 80), (132, 30), (600, 10)):
        base_text = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + size // 15))
            for _ in range(n_variants)
        ]
        texts += [
            " ".join(base_text.split()[:n_words])
            for n_words in (size * 3 // 4, size * 3 // 4 + 1, size // 2)
        ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicates(spark, sample_dir), NEAR_DUPLICATES_SQL, sample_dir
    )


def test_edge_cases_match_sql(unruly_documents, odd_dir):
    assert_matches_sql(
        near_duplicate_components(unruly_documents), NEAR_DUPLICATES_SQL, odd_dir
    )


def test_empty_table(no_documents):
    assert near_duplicate_components(no_documents).collect() == []


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(5, 75, 500_000), (3, 85, 2000)]
)
def test_borderline_pairs_match_brute_force(table, width, percent, block_shingles):
    texts = [
        *generate_borderline_texts(percent),
        "a b c d e f g",
        "a b c d e f g h",
        "i j k l m n",
        "i j k l m n o",
    ]
    components_df = near_duplicate_components(
        table(list(enumerate(texts)), TEXTS_SCHEMA), width, percent, block_shingles
    )
    assert_same_rows(components_df, brute_force_clusters(texts, width, percent))


def test_word_hash_collisions_cause_no_false_positives_or_negatives(table):
    rng = random.Random(2)
    colliding_text = " ".join(rng.choices(COLLIDING_WORDS, k=200))
    texts = [*COLLIDING_WORDS, *(f"a b c d {word} e f g h" for word in COLLIDING_WORDS)]
    texts += [f"{colliding_text} {suffix}" for suffix in ("u v w", "x y z")]
    expected = brute_force_clusters(texts, 5, 75)
    assert [label for *_, label in expected] == [0, 1, 2, 3, 4, 4]
    assert_same_rows(
        near_duplicate_components(table(list(enumerate(texts)), TEXTS_SCHEMA)), expected
    )


def test_one_bit_hash_preserves_set_sizes_and_components(monkeypatch):
    texts = generate_borderline_texts(3)
    original_hashes = Words.hashes
    monkeypatch.setattr(Words, "hashes", lambda words: original_hashes(words) & 1)
    full_mask = np.ones(len(texts), bool)
    ids = np.arange(len(texts))
    labels = merge_similar_components(
        ShingleSets.numbered(pa.array(texts), 5), ids, full_mask, full_mask, 75
    )
    assert list(
        zip(ids, ShingleSets.of(pa.array(texts), 5).sizes, labels)
    ) == brute_force_clusters(texts, 5, 75)


def test_templated_pages_just_below_threshold_are_not_candidate_pairs():
    template = " ".join(f"t{n}" for n in range(204))
    pages = [
        " ".join([template, *(f"{page}-{n}" for n in range(36))])
        for page in range(2000)
    ]
    shingle_sets = ShingleSets.numbered(pa.array([*pages, pages[0]]), 5)
    full_mask = np.ones(2001, bool)
    with patch.object(np, "bitwise_count", wraps=np.bitwise_count) as popcount_spy:
        assert merge_similar_components(
            shingle_sets, np.arange(2001), full_mask, full_mask, 75
        ).tolist() == [*range(2000), 0]
    assert sum(len(call.args[0]) for call in popcount_spy.call_args_list) < 5 * len(
        pages
    )


def test_hamming_distance_never_exceeds_symmetric_difference():
    shingle_sets = ShingleSets.of(pa.array(generate_borderline_texts(1)[:60]), 5)
    sketches = build_bit_sketches(shingle_sets)
    for a, b in combinations(range(60), 2):
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(
            np.setxor1d(shingle_sets.at(a), shingle_sets.at(b))
        )


def test_similar_sets_share_key_when_all_shingles_are_in_one_segment():
    sketches = build_banded_sketches(
        ShingleSets(np.array([1, 2, 4, 1, 2, 4, 8], np.uint64), np.array([0, 3, 7])), 75
    )
    left_keys, right_keys = np.split(sketches.keys, sketches.sizes[:1])
    assert (
        sketches.surplus.tolist() == [0, 0]
        and len(np.intersect1d(left_keys, right_keys)) == 1
    )


def test_rejects_unsupported_threshold(no_documents):
    with pytest.raises(ValueError):
        near_duplicate_components(no_documents, percent=50)
