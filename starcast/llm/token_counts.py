"""Exact token counts, computed by batch encoding in tasks that return only the lengths.

A tokenizer needs about 100 times a text's size in memory. Long texts are therefore split at boundaries that preserve
tokenization, and the pieces are batched by byte size rather than row count. If every word end is a safe boundary,
texts are also split into words, and each worker caches the token count per word. No shuffle is required.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starcast.llm.arrays import sizes_to_offsets, from_binary
from starcast.llm.inputs import select_id_and_text
from starcast.llm.tasks import map_chunks, slice_by_size
from starcast.llm.words import WHITE_SPACE, WordCache, Words, is_whitespace

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Candidate split points: after a word, and after a run of letters or of digits.
_WORD_END = r"(?<=\S)(?=\s)"
_RUN_END = r"(?<=[^\W\d_])(?=[\W\d_])|(?<=\d)(?=\D)"
_LONE_SPACE = r"(?<=[^\s▁])(?= [^\s▁])"

# Characters of context on each side used to validate a split point.
_CONTEXT_CHARS = 64


class JsonTokenizer:
    """Wrapper for a `tokenizers` vocabulary. Tokens never span a pre-tokenizer boundary."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probes = {
            _WORD_END: ["a b", "a\nb", ". b", ".\nb"],
            _RUN_END: ["a,", "a1", "a_", "1a", "1,"],
        }
        patterns = [
            pattern
            for pattern, samples in probes.items()
            if all(map(self._splits, samples))
        ]
        self.boundary = re.compile("|".join(patterns)) if patterns else None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.context = _CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        spans_words = any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
        self.cuts_at_words = (
            _WORD_END in patterns and not spans_words and self._encodes_words_alike()
        )

    def _encodes_words_alike(self) -> bool:
        """Check that per-word encoding matches whole-text encoding, which fails if e.g. a prefix space is added."""
        probe = "".join(
            f"It's 42, café.{chr(byte) * run}"
            for byte in WHITE_SPACE
            for run in (1, 2, 3)
        )
        words = split_words_with_leading_space(pa.array([probe])).strings().to_pylist()
        return self.ids(probe) == [
            token for word in words for token in self.ids(word.decode())
        ]

    def _splits(self, sample: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return pre_tokenizer is not None and pre_tokenizer.pre_tokenize_str(sample)[0][
            1
        ] == (0, 1)

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece model. Spaces are safe split points unless a piece crosses a word boundary."""

    context = _CONTEXT_CHARS
    cuts_at_words = False

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.boundary = (
            None
            if any("▁" in piece.lstrip("▁") for piece in pieces)
            else re.compile(_LONE_SPACE)
        )

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))


AnyTokenizer = JsonTokenizer | SentencePieceTokenizer
_FORMATS = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}


def load_tokenizer(suffix: str, definition: bytes) -> AnyTokenizer:
    return _FORMATS[suffix](definition)


def split_words_with_leading_space(texts: pa.Array) -> Words:
    """Split non-null texts into words, keeping each word's leading whitespace.

    A split must not follow non-ASCII whitespace, so splits are made only after a visible ASCII character or a
    character in U+00C0 to U+07FF, a range that contains no whitespace.
    """
    data, offsets = from_binary(texts, np.uint8)
    can_end_word = data - np.uint8(0x21) <= 0x7E - 0x21
    can_end_word[1:] |= (data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3) & (data[1:] >= 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = can_end_word[:-1] & is_whitespace(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(data, boundaries.repeat(2)[1:-1], np.searchsorted(boundaries, offsets))


def split_at_token_boundaries(
    text: str, tokenizer: AnyTokenizer, min_chars: int
) -> Iterator[str]:
    """Split a text into pieces of `min_chars` characters or slightly more, preserving its tokenization.

    Splits fall on boundaries that no vocabulary token spans. Each is also validated by encoding its context, which
    avoids splitting a special token and detects whether the tokenizer restores a leading space itself.
    """
    start, search_pos = 0, min_chars
    while tokenizer.boundary and (match := tokenizer.boundary.search(text, search_pos)):
        end = match.start()
        before, after = (
            text[max(start, end - tokenizer.context) : end],
            text[end : end + tokenizer.context],
        )
        full_ids, left_ids = tokenizer.ids(before + after), tokenizer.ids(before)
        skips = (
            skip
            for skip in range(1 + after.startswith(" "))
            if left_ids + tokenizer.ids(after[skip:]) == full_ids
        )
        if (skip := next(skips, None)) is None:
            search_pos = end + 1
        else:
            yield text[start:end]
            start = end + skip
            search_pos = end + skip + min_chars
    yield text[start:]


def token_lengths(
    texts: Sequence[str], tokenizer: AnyTokenizer, piece_chars: int, batch_bytes: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    pieces_by_text = [
        (
            [*split_at_token_boundaries(text, tokenizer, piece_chars)]
            if len(text) > piece_chars
            else (text,)
        )
        for text in texts
    ]
    pieces = [piece for group in pieces_by_text for piece in group]
    batches = slice_by_size(
        np.array([len(piece.encode()) for piece in pieces]), batch_bytes
    )
    lengths = np.array(
        [length for batch in batches for length in tokenizer.lengths(pieces[batch])]
    )
    return np.diff(
        sizes_to_offsets(lengths)[
            sizes_to_offsets(np.array([len(group) for group in pieces_by_text]))
        ]
    )


@lru_cache(maxsize=2)
def token_counter(
    suffix: str, definition: bytes, piece_chars: int, batch_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that counts tokens in binary texts. It is cached so Python workers reuse it across tasks."""
    tokenizer = load_tokenizer(suffix, definition)

    def count_uncached(texts: pa.Array) -> pa.Array:
        decoded = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(token_lengths(decoded, tokenizer, piece_chars, batch_bytes))

    if not tokenizer.cuts_at_words:
        return count_uncached
    cache = WordCache(count_uncached)

    def count_cached(texts: pa.Array) -> pa.Array:
        words = split_words_with_leading_space(texts)
        return pa.array(
            np.diff(sizes_to_offsets(cache.answers(words).to_numpy())[words.bounds])
        )

    return count_cached


def count_tokens(
    documents: DataFrame,
    vocabulary: str | None = None,
    limit: int = 1024,
    piece_chars: int = 16_384,
    batch_bytes: int = 131_072,
) -> DataFrame:
    """Count the tokens in each row's `text`, returning `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit`.

    No BOS or EOS token is added, and nothing is truncated or padded. Special tokens within a text get the tokenizer
    library's default handling. Null text is treated as empty and has no tokens, and invalid UTF-8 is decoded as
    replacement characters. Texts of any length are counted in full; a span with no safe boundary is encoded in one
    piece. Duplicate rows and rows with a null id are counted like any others. Other columns are ignored, and empty
    input produces an empty result.

    Args:
        vocabulary: Path to a `tokenizers` .json or SentencePiece .model file, needed only on the driver. Defaults
            to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory.
        piece_chars, batch_bytes: The piece size for long texts and the batch size per tokenizer call. Neither
            affects the counts.
    """
    vocab_path = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    suffix = vocab_path.suffix
    if suffix not in _FORMATS or min(piece_chars, batch_bytes) < 1:
        raise ValueError(
            f"the vocabulary must end in {' or '.join(_FORMATS)}, and both sizes must be positive"
        )
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        vocab_path.read_bytes()
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = chunk["text"].cast(pa.large_binary()).fill_null(b"")
        n_tokens = token_counter(
            suffix, vocab_broadcast.value, piece_chars, batch_bytes
        )(texts)
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(texts),
                "n_tokens": n_tokens,
            }
        )

    counts = map_chunks(
        select_id_and_text(documents),
        count_chunk_tokens,
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT",
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
