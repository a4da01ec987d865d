"""Subword tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from bisect import bisect_right
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import sizes_to_offsets, from_binary, to_binary
from starcast.llm.words import WHITE_SPACE, WordCache, Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_SPLIT_SEARCH_WINDOW = 16
_WORDS_PER_CALL = 512
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION = b'!"#$%&()*+,-./:;?'


class SubwordTokenizer:
    """A tokenizer that is broadcast to executors. Only the driver needs access to the file.

    Args:
        path: Path to a tokenizer JSON file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text. Nulls are treated as empty."""
        ids, offsets = _get_cached_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, excluding the end token."""
        return np.diff(_get_cached_encoder(self._definition.value).encode(texts)[1])

    def prefix_length(self, text: str, n_tokens: int) -> int:
        """Return the character length of a prefix with `n_tokens` tokens, or slightly fewer if none matches exactly.

        A partial word is tokenized differently from the full word, so the token count is not monotonic within a word.
        """

        def count_prefix_tokens(length: int) -> int:
            return self.count(pa.array([text[:length]]))[0]

        estimate = (
            bisect_right(range(len(text) + 1), n_tokens, key=count_prefix_tokens) - 1
        )
        candidates = range(
            max(estimate - _SPLIT_SEARCH_WINDOW, 0),
            min(estimate + _SPLIT_SEARCH_WINDOW, len(text)) + 1,
        )
        by_distance = sorted(candidates, key=lambda length: abs(length - estimate))
        return next(
            (
                length
                for length in by_distance
                if count_prefix_tokens(length) == n_tokens
            ),
            estimate,
        )


class _Encoder:
    """Caches token ids per distinct word, provided a probe shows that tokenization is context-independent."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        separators = [
            chr(byte) * length
            for byte in WHITE_SPACE + _PUNCTUATION
            for length in (1, 2)
        ]
        probe = pa.array(
            [
                "".join(
                    f"It's 42, Or so. Yes{separator}"
                    for separator in separators + added_tokens
                )
            ]
        )
        self._by_word = np.array_equal(
            self._whole(probe)[0],
            self._whole(_split_words_and_punctuation(probe).strings())[0],
        )

        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [*added_tokens, *(f"{chr(code)}ab{chr(code)}" for code in range(256))]
        )
        probe = probe.filter(pc.match_substring_regex(probe, _LATIN_WORD))
        self._has_shortcut = all(
            map(np.array_equal, self._whole(probe), self._latin(probe))
        )
        self._memo = WordCache(self._ids_by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids, sizes = self._whole(texts)
            return ids, sizes_to_offsets(sizes)
        words = _split_words_and_punctuation(texts)
        ids, offsets = from_binary(self._memo.answers(words), "<u4")
        return ids, offsets[words.bounds]

    def _ids_by_word(self, words: pa.Array) -> pa.Array:
        words = words.view(pa.string())
        is_latin = (
            np.asarray(pc.match_substring_regex(words, _LATIN_WORD), bool)
            & self._has_shortcut
        )
        encoded_groups = self._whole(words.filter(~is_latin)), self._latin(
            words.filter(is_latin)
        )
        packed_ids = pa.concat_arrays(
            [to_binary(ids, sizes_to_offsets(sizes)) for ids, sizes in encoded_groups]
        )
        return packed_ids.take(np.argsort(np.argsort(is_latin, kind="stable")))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the full tokenizer pipeline and return flat token ids and per-text token counts."""
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        id_lists = [
            encoding.ids
            for batch in batched(decoded, _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _latin(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that need only lowercasing and no splitting. This fast path costs a third of `_whole`."""
        lowercased = pc.utf8_lower(words).to_numpy(zero_copy_only=False).tolist()
        id_lists = (
            self._model_alone.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(lowercased, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts into words, also splitting where `_PUNCTUATION` follows an ASCII letter to reduce cardinality."""
    words = Words.of(texts)
    candidates = np.flatnonzero(
        words.data - np.uint8(min(_PUNCTUATION))
        <= max(_PUNCTUATION) - min(_PUNCTUATION)
    )
    follows_letter = (words.data[candidates - 1] | 0x20) - np.uint8(ord("a")) < 26
    split_points = candidates[
        follows_letter & np.isin(words.data[candidates], list(_PUNCTUATION))
    ]
    word_indices = np.searchsorted(words.edges, split_points) // 2
    edges = np.insert(
        words.edges, np.repeat(2 * word_indices + 1, 2), np.repeat(split_points, 2)
    )
    return Words(
        words.data, edges, words.bounds + np.searchsorted(word_indices, words.bounds)
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return the per-process encoder. Spark reuses Python workers, so later tasks start with a warm word cache."""
    return _Encoder(definition)
