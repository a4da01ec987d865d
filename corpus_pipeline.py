"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
including extra ones. Rows with a null id are dropped, and the rest are deduplicated by id (`deduplicate_by_id`).
Very long texts are evaluated in full, and an empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, left

from starcast.llm.exact import find_exact_duplicates
from starcast.llm.inputs import deduplicate_by_id, read_corpus_table
from starcast.llm.jaccard import near_duplicate_components
from starcast.llm.language import LanguageIdentifier
from starcast.llm.packing import assemble_sequences, split_documents, place_pieces
from starcast.llm.queries import TRAINING_MIXTURE
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import materialize_step
from starcast.llm.token_budget import mix_subwords
from starcast.storage.scratch import materialize_counted

MIN_LANGUAGE_SCORE = 0.5

# A stage that keeps more documents than this joins on their ids with a shuffle instead of a broadcast.
MAX_BROADCAST_IDS = 1_000_000

# The corpus has just been deduplicated, so reach the target weights by downsampling instead of repeating documents.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, size=0.75, max_epochs=1)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the existing labels, set `lang` to its prediction and drop low-confidence rows.

    Texts that are null, empty or contain no letters are dropped. If no document has a label, the result is empty.
    """
    return LanguageIdentifier.fit(docs).keep_identified(
        deduplicate_by_id(docs), MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null text counts as empty."""
    return _filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words never match and are always kept."""
    return _filter_by_doc_ids(
        docs,
        near_duplicate_components(docs).filter(col("doc_id") == col("component_id")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each mixture leaf up to its token budget, truncating its last document and updating `n_chars`.

    Texts without subword tokens are dropped, and null labels form their own leaf.
    """
    sampled_df = mix_subwords(docs, SINGLE_EPOCH_MIXTURE, SubwordTokenizer(spark))
    deduped_df = deduplicate_by_id(docs)
    selected_df = _materialize_for_join(sampled_df.select("doc_id", "kept_chars"))
    kept_chars = selected_df["kept_chars"]
    truncated = {"text": left(deduped_df["text"], kept_chars), "n_chars": kept_chars}
    columns = (
        (
            coalesce(truncated[name].cast(dtype), deduped_df[name]).alias(name)
            if name in truncated
            else deduped_df[i]
        )
        for i, (name, dtype) in enumerate(deduped_df.dtypes)
    )
    return deduped_df.join(
        selected_df, deduped_df["doc_id"] == selected_df["doc_id"]
    ).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 4,096-token training sequence, with its documents. A null text yields only the EOS token."""
    return assemble_sequences(
        place_pieces(split_documents(deduplicate_by_id(docs), SubwordTokenizer(spark)))
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _materialize_for_join(df: DataFrame) -> DataFrame:
    materialized_df, n_rows = materialize_counted(df)
    return (
        broadcast(materialized_df) if n_rows <= MAX_BROADCAST_IDS else materialized_df
    )


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(docs)
    ids_df = _materialize_for_join(selected_df.select("doc_id"))
    return deduped_df.join(
        ids_df, deduped_df["doc_id"] == ids_df["doc_id"], "left_semi"
    )
