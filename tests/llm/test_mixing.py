"""Tests for data mixing against hand-computed token budgets and brute-force sampling over epochs."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, length, lit, xxhash64

from starcast.llm.inputs import read_corpus_table
from starcast.llm.mixing import Mixture, allocate_leaf_budgets, mix_documents
from starcast.llm.queries import TRAINING_MIXTURE, source_mixture
from tests.comparison import assert_same_rows
from tests.llm.corpus import split_words

LEAVES = [
    ("web", "en", "a"),
    ("web", "en", "b"),
    ("web", "de", "a"),
    ("books", "en", "c"),
]


def brute_force_mixture(documents_df, mixture):
    sort_keys = array(
        *(
            xxhash64(lit(mixture.seed), lit(epoch), "doc_id")
            for epoch in range(mixture.max_epochs)
        )
    )
    rows_by_leaf = defaultdict(list)
    for row in documents_df.withColumn("draws", sort_keys).collect():
        leaf = (
            mixture.source_domains.get(row.source, "unknown"),
            row.lang or "unknown",
            row.source or "unknown",
        )
        rows_by_leaf[leaf].append((row.draws, row.doc_id, len(split_words(row.text))))
    available_tokens = {
        leaf: sum(row[2] for row in rows) for leaf, rows in rows_by_leaf.items()
    }
    for leaf, budget in allocate_leaf_budgets(available_tokens, mixture).items():
        remaining = budget
        for epoch in range(mixture.max_epochs):
            for _, doc_id, n_tokens in sorted(
                (sort_keys[epoch], *rest) for sort_keys, *rest in rows_by_leaf[leaf]
            ):
                if n_selected := min(remaining, n_tokens):
                    remaining -= n_selected
                    yield doc_id, *leaf, n_tokens, epoch, n_selected, budget
        assert remaining == 0


@pytest.mark.parametrize(
    ("tokens", "changes", "expected"),
    [
        pytest.param(
            [900, 900, 900, 900],
            {},
            [200, 200, 200, 200],
            id="weights_multiply_down_the_tree",
        ),
        pytest.param(
            [50, 900, 900, 900],
            {},
            [50, 350, 200, 200],
            id="a_sibling_covers_a_shortage",
        ),
        pytest.param(
            [50, 250, 900, 900], {}, [50, 250, 300, 200], id="then_another_language"
        ),
        pytest.param(
            [50, 250, 220, 900], {}, [50, 250, 220, 280], id="then_another_domain"
        ),
        pytest.param([50, 50, 50, 50], {}, [50, 50, 50, 50], id="the_corpus_runs_out"),
        pytest.param(
            [50, 900, 900, 900],
            {"max_epochs": 3},
            [150, 250, 200, 200],
            id="epochs_add_supply",
        ),
        pytest.param(
            [900, 900, 900, 900],
            {"source_weights": {"a": 0}},
            [0, 600, 0, 200],
            id="weight_zero",
        ),
    ],
)
def test_allocates_leaf_budgets(tokens, changes, expected):
    mixture = Mixture(
        domain_weights={"web": 3},
        language_weights={"en": 2},
        total_tokens=800,
        max_epochs=1,
    )
    assert allocate_leaf_budgets(
        dict(zip(LEAVES, tokens)), replace(mixture, **changes)
    ) == dict(zip(LEAVES, expected))


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.integers(0, 99), min_size=4, max_size=4),
    st.integers(0, 900),
    st.floats(0.01, 9),
)
def test_rounding_preserves_total_budget(tokens, budget, weight):
    mixture = Mixture(
        {},
        {"web": weight},
        {"de": weight},
        {"b": weight},
        total_tokens=budget,
        max_epochs=2,
    )
    budgets = allocate_leaf_budgets(dict(zip(LEAVES, tokens)), mixture)
    assert sum(budgets.values()) == min(budget, 2 * sum(tokens))
    assert all(
        0 <= budgets[leaf] <= 2 * n_tokens for leaf, n_tokens in zip(LEAVES, tokens)
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_mixture(
        read_corpus_table(spark, sample_dir, "documents"), TRAINING_MIXTURE
    )
    assert_same_rows(source_mixture(spark, sample_dir), expected)


def test_edge_cases_match_brute_force(spark, unruly_documents, odd_dir):
    mixture = replace(TRAINING_MIXTURE, size=0.3, max_epochs=3, seed=7)
    expected = brute_force_mixture(
        read_corpus_table(spark, odd_dir, "documents"), mixture
    )
    assert_same_rows(mix_documents(unruly_documents, mixture), expected)


def test_empty_table(no_documents):
    assert mix_documents(no_documents, Mixture(), tokens=length("text")).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Mixture(source_weights={"a": -1})
