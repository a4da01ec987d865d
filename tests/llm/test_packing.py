"""Tests that sequence packing places every token of every document exactly once."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, floor, sort_array
from tokenizers import Tokenizer

from starcast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    split_documents,
    piece_lengths,
    place_pieces,
)
from starcast.llm.queries import packed_sequences
from starcast.llm.subwords import DEFAULT_VOCABULARY, SubwordTokenizer
from starcast.storage.scratch import materialize
from tests.comparison import assert_same_rows, fetch_sql_rows

PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def check_contiguous_and_sum_lengths(rows, group_col, offset_col):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[group_col]].append(row)
    for pieces in groups.values():
        assert [row[offset_col] for row in pieces] == [
            0,
            *accumulate(row.length for row in pieces[:-1]),
        ]
    return {key: sum(row.length for row in pieces) for key, pieces in groups.items()}


def test_sample_data_is_packed_losslessly_and_densely(spark, sample_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    }
    rows = packed_sequences(spark, sample_dir).collect()
    assert check_contiguous_and_sum_lengths(rows, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
    sequence_lengths = check_contiguous_and_sum_lengths(
        rows, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


def test_edge_cases_round_trip_through_assembled_sequences(
    spark, unruly_documents, ids_of
):
    settings = PackingSettings(capacity=100, shard_pieces=300)
    placed_df = materialize(
        place_pieces(
            split_documents(unruly_documents, SubwordTokenizer(spark), settings),
            settings,
        )
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placed_df, settings, pad_id=7).collect()
    }
    pieces = placed_df.drop("ids").collect()
    assert check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset") == {
        key: row.n_tokens for key, row in sequences.items()
    }
    tokens_by_sequence = {
        key: np.frombuffer(row.ids, "<u4") for key, row in sequences.items()
    }
    actual = Counter(
        (piece.doc_id, piece.start + index, token)
        for piece in pieces
        for index, token in enumerate(
            tokens_by_sequence[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ]
        )
    )
    input_rows = unruly_documents.select("doc_id", "text").collect()
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in input_rows
        for token in enumerate(ids_of(text))
    )


def test_empty_table(spark, no_documents):
    assert (
        assemble_sequences(
            place_pieces(split_documents(no_documents, SubwordTokenizer(spark)))
        ).collect()
        == []
    )


def test_sequence_is_padded_unless_length_is_power_of_two(table):
    rows = [(n, 0, n, n, 0, b"\1\0\0\0" * n) for n in (2, 3)]
    placed_df = table(rows, f"{PIECES_SCHEMA}, sequence_id INT, offset INT, ids BINARY")
    sequences = sorted(
        assemble_sequences(placed_df, PackingSettings(capacity=5), pad_id=7).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1, 1],
        [1, 1, 1, 7, 7],
    ]


def test_piece_lengths_fit_size_classes_within_slack():
    assert piece_lengths(4096 + 3000, PackingSettings()) == [4096, 2048, 819, 133]
    assert piece_lengths(2040, PackingSettings()) == [2040]
    assert piece_lengths(4096 + 3000, PackingSettings(slack=1)) == [4096, 3000]


def test_size_classes_pack_fixed_count_per_sequence_and_pool_remainders(table):
    lengths = [12, 6, 6, 5, 4, 4, 4, 4, 2, 1]
    pieces_df = table(
        [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    placed_df = place_pieces(pieces_df, PackingSettings(12))
    lengths_df = placed_df.groupBy("sequence_id").agg(
        sort_array(collect_list("length"), False)
    )
    assert_same_rows(
        lengths_df, [(0, [12]), (1, [6, 6]), (2, [4, 4, 4]), (3, [5, 4, 2, 1])]
    )


def test_short_pieces_are_packed_by_size_class(table):
    pieces_df = table([(n, 0, 20 + n % 300) for n in range(15_000)], PIECES_SCHEMA)
    classes_df = (
        place_pieces(pieces_df)
        .groupBy("sequence_id")
        .agg(collect_list(floor(4096 / col("length"))))
    )
    pooled_counts = Counter(
        size_class
        for _, classes in classes_df.collect()
        if classes != [len(classes)] * len(classes)
        for size_class in classes
    )
    assert all(count < size_class for size_class, count in pooled_counts.items())


def test_placement_is_independent_of_input_order(table):
    rows = [(n, 0, n % 7 + 1) for n in range(200)]
    settings = PackingSettings(16, shard_pieces=50)
    assert_same_rows(
        place_pieces(table(rows, PIECES_SCHEMA), settings),
        place_pieces(table(rows[::-1], PIECES_SCHEMA), settings),
    )
