"""Test token counts against encoding each full text directly with the underlying tokenizer."""

from __future__ import annotations

import os
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm import queries
from starcast.llm.token_counts import (
    JsonTokenizer,
    count_tokens,
    load_tokenizer,
    split_at_token_boundaries,
    split_words_with_leading_space,
    token_counter,
    token_lengths,
)
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.llm.corpus import COLLIDING_WORDS, TEXTS_SCHEMA

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", " ", "　", "\x1c", "\x85", "▁", "\x00"),
    *(
        "the",
        "It",
        "'s",
        "'",
        "ll",
        "Σ",
        "é",
        "é",
        "中文",
        "。",
        "😀",
        "42",
        "²",
        "_",
        ",",
        "...",
        "ⅷ",
    ),
    *("<|endoftext|>", "<|", "|>", "<s>", "</s>"),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(get_tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tokenizer_of(name):
    return load_tokenizer(
        get_tokenizer_path(name).suffix, get_tokenizer_path(name).read_bytes()
    )


def compute_reference_counts(rows, name=VOCABULARIES[0]):
    counts = [
        (doc_id, len((text or "").encode()), len(whole_encoder(name)(text or "")))
        for doc_id, text in rows
    ]
    return [(*row, row[2] > 1024) for row in counts]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    size=st.integers(1, 12),
)
def test_splitting_at_token_boundaries_preserves_tokens(name, text, size):
    encode = whole_encoder(name)
    assert [
        token
        for chunk in split_at_token_boundaries(text, tokenizer_of(name), size)
        for token in encode(chunk)
    ] == encode(text)


@pytest.mark.parametrize("name", VOCABULARIES[:2])
@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=3
    )
)
def test_splitting_at_word_boundaries_preserves_tokens(name, texts):
    encode = whole_encoder(name)
    words = split_words_with_leading_space(pa.array(texts, pa.string()))
    tokens_by_word = [encode(word.decode()) for word in words.strings().to_pylist()]
    assert tokenizer_of(name).cuts_at_words
    assert [
        sum(tokens_by_word[start:end], []) for start, end in pairwise(words.bounds)
    ] == list(map(encode, texts))


@pytest.mark.parametrize(
    "change", ["none", "adds_a_leading_space", "a_special_string_swallows_spaces"]
)
def test_per_word_encoding_is_only_used_when_it_preserves_counts(change):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(VOCABULARIES[0])))
    texts = ["a\nb\tc [x]   d", *COLLIDING_WORDS]
    if change == "adds_a_leading_space":
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    elif change == "a_special_string_swallows_spaces":
        tokenizer.add_special_tokens([AddedToken("[x]", rstrip=True)])
    count = token_counter(".json", tokenizer.to_str().encode(), 100, 1000)
    for batch in (texts, texts[::-1]):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in batch
        ]
        assert count(pa.array(batch).cast(pa.binary())).to_pylist() == expected


def test_counts_tokens_in_20mb_document(spark):
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, repeat(' two words,\\n', 1700000) AS text"
    )
    assert_same_rows(count_tokens(docs_df), [(1, 20_400_000, 6_800_000, True)])


@pytest.mark.parametrize(
    "unit", ["two words ", "line\n", "中文没有空格。", "aGVsbG8+/9x", "<|endoftext|>a,"]
)
def test_long_text_is_tokenized_in_evenly_sized_batches(unit):
    tokenizer = tokenizer_of(VOCABULARIES[0])
    texts = [unit * 20_000, *["short"] * 5_000]
    with patch.object(tokenizer, "lengths", wraps=tokenizer.lengths) as lengths_spy:
        lengths = token_lengths(texts, tokenizer, piece_chars=300, batch_bytes=10_000)
    batch_sizes = [
        len("".join(call.args[0]).encode()) for call in lengths_spy.call_args_list
    ]
    assert 9_000 < min(batch_sizes[:-1]) and max(batch_sizes) < 11_000
    assert lengths.tolist() == [
        len(whole_encoder(VOCABULARIES[0])(text)) for text in texts
    ]


def test_text_is_not_split_when_tokens_can_span_words():
    model = BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    assert list(
        split_at_token_boundaries(
            "a a a a a", JsonTokenizer(Tokenizer(model).to_str().encode()), 2
        )
    ) == ["a a a a a"]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_cases_match_reference_counts(unruly_documents, name):
    counts_df = count_tokens(
        unruly_documents, str(get_tokenizer_path(name)), piece_chars=50, batch_bytes=700
    )
    assert_same_rows(
        counts_df,
        compute_reference_counts(
            unruly_documents.select("doc_id", "text").collect(), name
        ),
    )


def test_token_limit_is_inclusive_and_saved_truncation_is_ignored(table, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(VOCABULARIES[0])))
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(length=8)
    tokenizer.save(tokenizer_path := str(tmp_path / "truncating.json"))
    counts_df = count_tokens(
        table([(n, " a" * n) for n in (1, 1024, 1025)], TEXTS_SCHEMA), tokenizer_path
    )
    assert_same_rows(
        counts_df,
        [(1, 2, 1, False), (1024, 2048, 1024, False), (1025, 2050, 1025, True)],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(table):
    invalid_utf8_df = table([(1, b"a\xffb")], "doc_id BIGINT, text BINARY").withColumn(
        "text", col("text").cast("string")
    )
    assert_same_rows(
        count_tokens(invalid_utf8_df),
        [(1, 3, *compute_reference_counts([(1, "a�b")])[0][2:])],
    )


def test_sample_data_matches_reference_counts(spark, sample_dir):
    expected = compute_reference_counts(
        fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_empty_table(no_documents):
    assert count_tokens(no_documents).collect() == []
