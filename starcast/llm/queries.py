"""Queries that run each operator with its production settings on a full table from a data directory."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from starcast.llm.archive import read_archive, write_archive
from starcast.llm.exact import find_exact_duplicates
from starcast.llm.filter_audit import (
    audit_filter_orders,
    compute_failure_masks,
    count_by_mask,
)
from starcast.llm.inputs import in_fold, read_corpus_table
from starcast.llm.jaccard import near_duplicate_components
from starcast.llm.language import LanguageIdentifier
from starcast.llm.licenses import scan_licenses
from starcast.llm.mixing import Mixture, mix_documents
from starcast.llm.packing import split_documents, place_pieces
from starcast.llm.permutations import PermutationIndex
from starcast.llm.scoring import score_documents
from starcast.llm.substrings import remove_repeats
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import materialize_step
from starcast.llm.token_counts import count_tokens
from starcast.llm.warc import describe_records, build_page_records
from starcast.llm.words import WORD_PATTERN
from starcast.storage.scratch import new_scratch_path

_DOMAIN_SOURCES = {
    "web": range(0, 8),
    "news": range(8, 13),
    "forums": range(13, 18),
    "books": range(18, 20),
}

# Default training mixture: downsample web, upsample books, and cap all data at two epochs.
TRAINING_MIXTURE = Mixture(
    source_domains={
        f"src{number}": domain
        for domain, numbers in _DOMAIN_SOURCES.items()
        for number in numbers
    },
    domain_weights={"web": 7, "news": 5, "forums": 3, "books": 5},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    max_epochs=2,
)


def _words_sql(lower: bool) -> str:
    """Return a DuckDB expression that splits a document into words, for the reference SQL used in tests."""
    text_expr = (
        f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
        if lower
        else "text"
    )
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{WORD_PATTERN}')"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return materialize_step(
        spark,
        lambda: PermutationIndex.build(vectors).search(
            vectors.filter(col("vec_id") % 20 == 0)
        ),
    )


def web_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write every page as a WARC record, then read the archive back and return each page's record metadata.

    Args:
        archive_dir: A new directory in which to persist the archive.
    """

    def round_trip() -> DataFrame:
        path = archive_dir or new_scratch_path(spark)
        write_archive(
            build_page_records(read_corpus_table(spark, data_dir, "pages")), path
        )
        return describe_records(read_archive(spark, path))

    page_id = col("record_no").alias("page_id")
    return materialize_step(spark, round_trip).select(
        page_id, "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WEB_ARCHIVE_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 THEN nullif(last_copy, page_id) END AS refers_to,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_copy FROM pages)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a hash of the remaining text."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_words_sql(lower=False)} AS words FROM documents)
), runs AS (
    SELECT *, CASE WHEN count(*) OVER onward = 35 THEN string_agg(word, ' ') OVER onward END AS run
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM (SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS recurs FROM runs)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized `TRAINING_MIXTURE`, with one row per sampled document and epoch."""
    return mix_documents(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(folds=4, fold=2)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's attention-model and unigram log-probabilities. A seventh is held out of both models."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        in_fold(folds=7, fold=2),
        SubwordTokenizer(spark),
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out) AS held_out,
           unnest(list_append({_words_sql(lower=True)}, ' ')) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_words_sql(lower=True)} AS words FROM documents)
    ) QUALIFY place <= greatest(1, n_words - 4)
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS neighbour FROM sized a JOIN sized b USING (shingle)
    GROUP BY node, neighbour, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents UNION SELECT doc_id, neighbour FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY ALL
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = f"""
SELECT *, doc_id = keep_id AS kept FROM (
    SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
               coalesce(array_to_string({_words_sql(lower=False)}, ''), '') AS content
        FROM documents
    )
)
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document as comma-separated identifiers."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses.withColumn("licenses", array_join("licenses", ","))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position and token id checksum."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed segments, with token ids replaced by a CRC-32 to avoid shuffling them."""
    segments = split_documents(documents, SubwordTokenizer(documents.sparkSession))
    return place_pieces(
        segments.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those exceeding a 1,024-token context."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the removal counts and cost of each of five filters, per source and for every filter order."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filter_orders(
        materialize_step(
            spark, lambda: count_by_mask(compute_failure_masks(documents), labels)
        )
    )


FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), failures AS (
    SELECT part, quality, toxic, list_filter([
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content) THEN 'C' END,
        CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY content) THEN 'E' END
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content, {_words_sql(lower=False)} AS words
        FROM documents
    ) LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, list_contains(failed, filter_order[step]) AS fails,
           coalesce(list_min(list_transform(failed, lambda letter: strpos(filter_order, letter))), 6) AS removed_at
    FROM failures, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5
), report AS (
    SELECT part, filter_order, step::INT AS step, count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed, count(*) FILTER (fails AND removed_at < step) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM report
"""
