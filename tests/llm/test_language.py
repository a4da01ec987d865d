"""Tests for language identification, evaluated by held-out accuracy."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starcast.llm.language import (
    _NGRAM_MULTIPLIERS,
    LanguageIdentifier,
    LanguageSettings,
    OneVsOneClassifier,
)
from starcast.llm.queries import document_languages
from starcast.llm.svm import SparseVector, fit_linear_svm
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    generate_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def six_languages(table):
    rng = random.Random(2)
    return table(
        [
            (n, generate_text(rng, 40, lang), lang, None)
            for n, lang in enumerate(list(SYLLABLES) * 60)
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(six_languages):
    return LanguageIdentifier.fit(six_languages, LanguageSettings(examples_per_side=50))


def test_sample_data_meets_accuracy_target(spark, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
    assert fmean(row.score >= 0.5 for row in rows) > 0.99


def test_one_vs_one_classifiers_pair_languages_only_within_family(identifier):
    assert {
        level: (classifier.names, len(classifier.weights))
        for level, classifier in identifier.tournaments.items()
    } == {
        None: (("germanic", "romance", "uralic"), 3),
        "germanic": (("de", "en", "nl"), 3),
        "romance": (("es", "fr"), 1),
        "uralic": (("fi",), 0),
    }


def test_distinguishes_related_languages_in_short_texts(identifier):
    rng = random.Random(3)
    labels = list(SYLLABLES) * 50
    languages, _ = identifier.identify([generate_text(rng, 8, lang) for lang in labels])
    assert np.mean(languages == labels) > 0.97


def test_prediction_uses_full_text_and_unseen_script_scores_low(identifier):
    rng = random.Random(4)
    languages, scores = identifier.identify(
        [
            f"{generate_text(rng, 2000, 'fr')} {generate_text(rng, 40_000, 'de')}",
            "これは日本語の文章です",
        ]
    )
    assert languages[0] == "de" and scores[1] < 0.5 < scores[0]


def identify_language_reference(identifier, text):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    normalised = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    feature_counts = Counter()
    for size, multiplier in enumerate(_NGRAM_MULTIPLIERS.ravel().tolist(), 1):
        for ngram, count in Counter(
            normalised[start : start + size] for start in range(len(normalised))
        ).items():
            feature_counts[
                int.from_bytes(ngram, "little") * multiplier % 2**32
                >> 32 - identifier.feature_bits
            ] += count

    label, score = None, 1.0
    for _ in ("family", "language"):
        classifier = identifier.tournaments[label]
        min_margins = dict.fromkeys(classifier.names, math.inf)
        for (first, second), weights in zip(
            combinations(classifier.names, 2), classifier.weights.tolist()
        ):
            margin = sum(
                weights[feature] * math.sqrt(count / (4 * len(normalised)))
                for feature, count in feature_counts.items()
            )
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        label = max(sorted(min_margins), key=min_margins.get)
        score /= 1 + math.exp(-4 * min_margins[label])
    return label, score


def test_predictions_match_reference_implementation(identifier, table):
    expected = [
        (doc_id, *identify_language_reference(identifier, text))
        for doc_id, text, _, _ in generate_edge_case_documents()
    ]
    assert_same_rows(
        identifier.predict(table(generate_edge_case_documents(), DOCUMENTS_SCHEMA)),
        expected,
    )


def test_breaks_ties_alphabetically(identifier):
    zeroed_classifiers = {
        level: OneVsOneClassifier(classifier.names, 0 * classifier.weights)
        for level, classifier in identifier.tournaments.items()
    }
    languages, scores = LanguageIdentifier(
        zeroed_classifiers, identifier.feature_bits
    ).identify(["anything"])
    assert (languages[0], scores[0]) == ("de", 0.25)


def test_peak_memory_is_bounded_for_20_mb_text(identifier):
    text = f"{generate_text(random.Random(6), 3500)}. " * 1000
    tracemalloc.start()
    try:
        languages, _ = identifier.identify([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(text) > 20_000_000 and languages[0] == "en" and peak_bytes < 5 * len(text)
    )


def test_model_is_independent_of_input_partitioning(six_languages, identifier):
    retrained = LanguageIdentifier.fit(
        six_languages.repartition(5), LanguageSettings(examples_per_side=50)
    )
    for level, classifier in identifier.tournaments.items():
        assert np.array_equal(classifier.weights, retrained.tournaments[level].weights)


def test_predicts_and_filters_edge_cases(unruly_documents):
    model = LanguageIdentifier.fit(unruly_documents)
    input_rows = unruly_documents.select("doc_id", "text").collect()
    predictions = model.predict(unruly_documents).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in input_rows]
    for (_, text), row in zip(input_rows, predictions):
        assert (row[1:] == ("und", 0.0)) == (not any(map(str.isalpha, text or "")))
        assert row.lang_pred in ("en", "de", "fr", "es", "und") and 0 <= row.score <= 1
    filtered_df = model.keep_identified(unruly_documents, 0.5)
    assert filtered_df.dtypes == unruly_documents.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "lang"),
        [row[:2] for row in predictions if row.score >= 0.5],
    )


def test_fit_with_zero_or_one_class(no_documents, six_languages):
    empty_model = LanguageIdentifier.fit(no_documents)
    assert empty_model.predict(no_documents).collect() == []
    assert_same_rows(
        empty_model.predict(six_languages).drop("doc_id").distinct(), [("und", 0.0)]
    )
    languages, scores = LanguageIdentifier.fit(
        six_languages.withColumn("lang", lit("tlh"))
    ).identify(["word"])
    assert (languages[0], scores[0]) == ("tlh", 1.0)


def test_svm_maximises_margin():
    vectors = [
        SparseVector.of(np.array(point)) for point in ([1.0, 0], [5, 1], [0, 2], [1, 9])
    ]
    weights = fit_linear_svm(
        vectors, np.array([1, 1, -1, -1]), 2, cost=1000, random=np.random.default_rng(1)
    )
    assert weights == pytest.approx([1, -0.5], abs=0.02)
