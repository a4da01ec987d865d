"""Test that each corpus pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starcast.llm.mixing import allocate_leaf_budgets
from starcast.llm.queries import EXACT_DUPLICATES_SQL, NEAR_DUPLICATES_SQL
from starcast.llm.subwords import DEFAULT_VOCABULARY
from tests.comparison import fetch_sql_rows
from tests.llm.corpus import generate_edge_case_documents, split_words


def ids(data_dir, query="FROM documents", condition="true"):
    return sorted(
        row[0]
        for row in fetch_sql_rows(
            str(data_dir), f"SELECT doc_id FROM ({query}) WHERE {condition}"
        )
    )


@cache
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@cache
def tokens_of(text):
    return [*tokenizer().encode(text, add_special_tokens=False).ids, 2]


def count_tokens_by_leaf(data_dir):
    totals = Counter()
    domains = corpus_pipeline.SINGLE_EPOCH_MIXTURE.source_domains
    for text, lang, source in fetch_sql_rows(
        str(data_dir), "SELECT text, lang, source FROM documents"
    ):
        totals[domains[source], lang, source] += len(tokens_of(text))
    return totals


def unpack_sequences(sequences_df):
    """Reconstruct each document's token IDs from the packed sequences."""
    chunks_by_doc = defaultdict(list)
    for row in sequences_df.collect():
        chunks = np.split(
            np.frombuffer(row.ids, "<u4")[: row.n_tokens], row.offsets[1:]
        )
        for doc_id, start, chunk in zip(row.doc_ids, row.starts, chunks):
            chunks_by_doc[doc_id].append((start, chunk.tolist()))
    return {
        doc_id: [token for _, chunk in sorted(doc_chunks) for token in chunk]
        for doc_id, doc_chunks in chunks_by_doc.items()
    }


def test_pipeline_end_to_end_on_sample_data(spark, sample_dir, tmp_path, monkeypatch):
    def with_input_capture(name, stage):
        def capture_input(session, docs_df, sf_dir):
            docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
            assert (
                docs_df.dtypes
                == session.read.parquet(f"{sf_dir}/documents.parquet").dtypes
            )
            return stage(session, docs_df, sf_dir)

        return name, capture_input

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
    )
    sequences_df = corpus_pipeline.run(spark, sample_dir)
    raw_dir, lang_id_dir, exact_dedup_dir, near_dedup_dir, mixed_dir = (
        tmp_path / name for name, _ in corpus_pipeline.STAGES
    )
    assert len(ids(lang_id_dir)) > 0.99 * len(ids(raw_dir))
    assert (
        ids(exact_dedup_dir)
        == ids(lang_id_dir, EXACT_DUPLICATES_SQL, "kept")
        != ids(lang_id_dir)
    )
    assert (
        ids(near_dedup_dir)
        == ids(exact_dedup_dir, NEAR_DUPLICATES_SQL, "doc_id = component_id")
        != ids(exact_dedup_dir)
    )
    assert set(ids(mixed_dir)) < set(ids(near_dedup_dir))

    budgets = allocate_leaf_budgets(
        count_tokens_by_leaf(near_dedup_dir), corpus_pipeline.SINGLE_EPOCH_MIXTURE
    )
    sampled_tokens = count_tokens_by_leaf(mixed_dir)
    shortfalls = Counter(
        budget - sampled_tokens[leaf] for leaf, budget in budgets.items()
    )
    assert set(shortfalls) <= {0, 1, 2} and shortfalls[0] > 0.9 * len(budgets)
    mixed_texts, full_texts = (
        dict(fetch_sql_rows(str(stage_dir), "SELECT doc_id, text FROM documents"))
        for stage_dir in (mixed_dir, near_dedup_dir)
    )
    assert all(
        full_texts[doc_id].startswith(text) for doc_id, text in mixed_texts.items()
    )
    assert ids(mixed_dir, condition="n_chars <> length(text)") == []
    assert unpack_sequences(sequences_df) == {
        doc_id: tokens_of(text) for doc_id, text in mixed_texts.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases(spark, unruly_documents, odd_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, unruly_documents, odd_dir)
    if name == "packing":
        assert unpack_sequences(result_df) == {
            doc_id: tokens_of(text or "")
            for doc_id, text, *_ in generate_edge_case_documents()
        }
        return
    output_ids = sorted(row.doc_id for row in result_df.collect())
    assert (
        result_df.dtypes == unruly_documents.dtypes
        and len(set(output_ids)) == len(output_ids) > 40
    )
    if name == "exact_dedup":
        assert output_ids == ids(odd_dir, EXACT_DUPLICATES_SQL, "kept")
    elif name == "near_dedup":
        assert output_ids == ids(odd_dir, NEAR_DUPLICATES_SQL, "doc_id = component_id")
    else:
        assert set(output_ids) <= {
            doc_id
            for doc_id, text, *_ in generate_edge_case_documents()
            if split_words(text)
        }


def test_empty_table(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
