"""Hierarchical language identification: predict the family first, then the language within it.

Both levels use one-vs-one linear SVMs on hashed byte n-grams. Each pairwise classifier within a family is trained
on only its two languages, so its weights capture the features that distinguish closely related languages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from starcast.llm.inputs import select_id_and_text, deduplicate_by_id
from starcast.llm.svm import SparseVector, fit_linear_svm
from starcast.llm.tasks import map_chunks, ship_package
from starcast.operators.ordering import top_n_per_group
from starcast.sources.literals import create_literal_table
from starcast.storage.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped into one fallback family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "balto-slavic": "be bg bs cs hr lt lv mk pl ru sk sl sr uk".split(),
    "celtic": "br cy ga gd".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si tg ur".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv mg ms su tl".split(),
    "sino-tibetan": "bo my zh".split(),
    "bantu": "rw sn sw xh zu".split(),
}

# Limits the size of the broadcast model: 32 KB per classifier by default.
MAX_PAIRWISE_CLASSIFIERS = 4096

_OTHER_FAMILY = "other"
_MARGIN_SLOPE = 4.0
_SNIPPET_WORDS = (3, 6, 12)
_HASH_BATCH_SIZE = 1 << 15
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# A mask and an odd hash multiplier for each n-gram size, from one to four bytes.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language classifier.

    Attributes:
        examples_per_side: Maximum labelled documents per class of a pairwise classifier, sampled by id hash.
        feature_bits: N-grams are hashed into `2 ** feature_bits` features.
        cost: SVM penalty (C), which trades off margin violations against the norm of the weights.
    """

    examples_per_side: int = 1000
    feature_bits: int = 13
    cost: float = 1.0
    seed: int = 1


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One row of `weights` per pair of `names`, in `combinations` order. A positive margin favours the first class."""

    names: tuple[str, ...]
    weights: np.ndarray

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, return the class with the largest minimum pairwise margin and that margin's logistic score."""
        min_margins = np.full((len(self.names), len(features)), np.inf)
        for (first, second), margin in zip(
            combinations(range(len(self.names)), 2), self.weights @ features.T
        ):
            min_margins[first] = np.minimum(min_margins[first], margin)
            min_margins[second] = np.minimum(min_margins[second], -margin)
        return np.array(self.names, object)[min_margins.argmax(axis=0)], 1 / (
            1 + np.exp(-_MARGIN_SLOPE * min_margins.max(axis=0))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-level model: `tournaments` maps None to the family classifier and each family to its language classifier."""

    tournaments: Mapping[str | None, OneVsOneClassifier]
    feature_bits: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> LanguageIdentifier:
        """Train on documents that have a `lang` and a letter in their `text`, using one task per pairwise classifier.

        Ids are handled by `deduplicate_by_id`. With no usable documents, the model labels every text as undetermined.
        """
        spark = documents.sparkSession
        ship_package(spark)
        labelled = deduplicate_by_id(
            select_id_and_text(documents, col("lang").cast("string"))
        )
        eligible = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        ).drop("text")
        sampled, languages = _sample_examples(materialize(eligible), settings)

        hierarchy = _build_hierarchy(languages, families)
        pairs = [
            (node, pair)
            for node, classes in hierarchy.items()
            for pair in combinations(classes.values(), 2)
        ]
        if len(pairs) > MAX_PAIRWISE_CLASSIFIERS:
            raise ValueError(
                f"the labels need more than {MAX_PAIRWISE_CLASSIFIERS} duels; group them into more families"
            )
        quotas = [
            (
                language,
                pair_id,
                sign,
                math.ceil(settings.examples_per_side / len(class_languages)),
            )
            for pair_id, (_, pair) in enumerate(pairs)
            for class_languages, sign in zip(pair, (1, -1))
            for language in class_languages
        ]
        assigned = sampled.join(
            create_literal_table(
                spark, quotas, "lang STRING, duel INT, sign INT, quota INT"
            ),
            "lang",
        )
        # Safe to broadcast: at most `examples_per_side` ids per language, and the check above bounds the languages.
        texts = labelled.drop("lang").join(
            broadcast(sampled.select("doc_id")), "doc_id"
        )
        examples = assigned.filter(col("rank_no") <= col("quota")).join(texts, "doc_id")
        by_pair = examples.repartitionById(max(1, len(pairs)), "duel").groupBy("duel")
        fitted = by_pair.applyInArrow(
            lambda group: _fit_pairwise_classifier(group, settings),
            "duel INT, weights BINARY",
        )
        weights = np.zeros((len(pairs), 1 << settings.feature_bits), np.float32)
        for pair_id, weight_bytes in fitted.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
        classifiers = {
            node: OneVsOneClassifier(
                tuple(classes),
                weights[
                    [i for i, (pair_node, _) in enumerate(pairs) if pair_node == node]
                ],
            )
            for node, classes in hierarchy.items()
        }
        return cls(classifiers, settings.feature_bits)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and a `score` from 0 to 1, using the full `text` as the only input.

        A text that is null or has no letters is undetermined, with score 0. A text unlike any training language
        scores about 0.25. Ties are broken alphabetically. Every row gets a prediction, including duplicates and
        rows with a null id. Empty input gives an empty result.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            languages, scores = model.value.identify(_decode_texts(chunk["text"]))
            return pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
            )

        return map_chunks(
            select_id_and_text(documents),
            predict_chunk,
            "doc_id BIGINT, lang_pred STRING, score DOUBLE",
        )

    def keep_identified(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Keep rows that `predict` scores at least `min_score` and set `lang` to the prediction, without a shuffle."""
        model = documents.sparkSession.sparkContext.broadcast(self)
        unlabelled = documents.withColumn("lang", lit(None).cast("string"))

        def label_and_filter(chunk: pa.RecordBatch) -> pa.RecordBatch:
            languages, scores = model.value.identify(_decode_texts(chunk["text"]))
            labelled = chunk.set_column(
                chunk.schema.get_field_index("lang"), "lang", pa.array(languages)
            )
            return labelled.filter(scores >= min_score)

        return map_chunks(unlabelled, label_and_filter, unlabelled.schema)

    def identify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.tournaments:
            return languages, scores
        valid_rows = np.flatnonzero([any(map(str.isalpha, text)) for text in texts])
        for start in range(0, len(valid_rows), 64):
            rows = valid_rows[start : start + 64]
            features = np.stack(
                [_extract_features(texts[row], self.feature_bits) for row in rows]
            )
            families, family_scores = self.tournaments[None].winners(features)
            for family in set(families):
                in_family = families == family
                languages[rows[in_family]], language_scores = self.tournaments[
                    family
                ].winners(features[in_family])
                scores[rows[in_family]] = family_scores[in_family] * language_scores
        return languages, scores


def _sample_examples(
    documents: DataFrame, settings: LanguageSettings
) -> tuple[DataFrame, list[str]]:
    """Sample documents per language in hash order. Return the sample, with `rank_no`, and the sorted languages.

    Rows are prefiltered by hash to about twice the sample size before ranking, so no task ranks a large language in full.
    """
    counts = sorted(
        documents.groupBy("lang").count().limit(MAX_PAIRWISE_CLASSIFIERS).collect()
    )
    fractions = [
        (language, (2 * settings.examples_per_side + 100) / count)
        for language, count in counts
    ]
    id_hash = xxhash64(lit(settings.seed), "doc_id")
    thresholds = create_literal_table(
        documents.sparkSession, fractions, "lang STRING, share DOUBLE"
    )
    candidates = (
        documents.join(broadcast(thresholds), "lang")
        .filter(id_hash / 2.0**64 + 0.5 <= col("share"))
        .drop("share")
    )
    sampled = top_n_per_group(
        candidates, ["lang"], [id_hash, "doc_id"], settings.examples_per_side
    )
    return materialize(sampled), [language for language, _ in counts]


def _build_hierarchy(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str | None, dict[str, list[str]]]:
    """Map each node of the hierarchy to its classes, in alphabetical order, and each class to its languages."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    grouped: dict[str, list[str]] = {}
    for language in languages:
        grouped.setdefault(family_by_language.get(language, _OTHER_FAMILY), []).append(
            language
        )
    family_nodes = {
        family: {language: [language] for language in members}
        for family, members in grouped.items()
    }
    return {None: dict(sorted(grouped.items())), **family_nodes} if languages else {}


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _extract_features(text: str, bits: int) -> np.ndarray:
    """Return the square roots of n-gram frequencies as a unit vector, ignoring case, digits and ASCII punctuation.

    N-grams are counted in batches to keep memory use within a few times the size of a long text.
    """
    padded = np.frombuffer(
        b" %b \0\0\0\0" % text.lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = padded != ord(" ")
    letters = padded[:-1][is_letter[:-1] | is_letter[1:]]
    windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))

    def count_ngrams(start: int) -> np.ndarray:
        buckets = (
            windows[start : start + _HASH_BATCH_SIZE].copy() & _NGRAM_MASKS
        ) * _NGRAM_MULTIPLIERS >> (32 - bits)
        return np.bincount(buckets.ravel(), minlength=1 << bits)

    counts = reduce(np.add, map(count_ngrams, range(0, len(windows), _HASH_BATCH_SIZE)))
    return np.sqrt(counts * (1 / (len(_NGRAM_MASKS) * len(windows))))


def _fit_pairwise_classifier(
    examples: pa.Table, settings: LanguageSettings
) -> pa.Table:
    """Fit one binary SVM, augmenting each document with a few random snippets so the model handles short texts."""
    examples = examples.sort_by("doc_id")
    rng = np.random.default_rng(settings.seed)
    vectors, labels = [], []
    for text, label in zip(
        _decode_texts(examples["text"]), examples["sign"].to_pylist()
    ):
        words = text.split()
        starts = [
            rng.integers(max(1, len(words) - size + 1)) for size in _SNIPPET_WORDS
        ]
        for sample in [
            text,
            *(
                " ".join(words[start : start + size])
                for start, size in zip(starts, _SNIPPET_WORDS)
            ),
        ]:
            vectors.append(
                SparseVector.of(_extract_features(sample, settings.feature_bits))
            )
            labels.append(label)
    weights = fit_linear_svm(
        vectors, np.array(labels), 1 << settings.feature_bits, settings.cost, rng
    )
    return pa.table(
        {
            "duel": examples["duel"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
