"""Licence scanning by canonical digest, using only built-in Spark functions.

Texts that differ in case, punctuation, layout, copyright lines, list numbering or spelling have the same canonical
form, whose SHA-256 is the join key into a catalogue. Matching is exact: on a whole document, one of its paragraphs
or lines, or, for a long licence, a span with the same prefix and length. A licence with a changed word, or a mention
within a sentence, does not match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    from_json,
    left,
    lit,
    lower,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starcast.llm.inputs import select_id_and_text, deduplicate_by_id
from starcast.llm.license_texts import known_digests, known_texts
from starcast.sources.literals import create_literal_table
from starcast.storage.scratch import materialize_counted

# Larger catalogues use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 500_000

# Canonical texts at least this long are matched anywhere in a document, located by their first `PREFIX_CHARS`.
LONG_TEXT_CHARS = 400
PREFIX_CHARS = 40

# All prefixes are combined into one regex, so a catalogue with more distinct prefixes is rejected.
MAX_PREFIXES = 5_000

_CATALOGUE_SCHEMA = "license_id STRING, length INT, opening STRING, digest STRING"

# Equivalent spellings, based on the SPDX matching guidelines. Maps a word prefix to its replacement.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

# Line prefixes that are not part of the licence terms: comment markers, then a copyright statement or a list number.
_OPTIONAL_PUNCTUATION = r"[^\p{L}\p{N}\n]*"
# After "copyright", these words indicate a wrapped sentence rather than a copyright statement without a year.
_PROSE_WORDS = "also|and|disclaimer|for|holder|in|interest|is|law|licen[cs]e|line|notice|of|on|or|owner|permission|statement"
_COPYRIGHT_MARKER = rf"copyright:? *(?:\(c\)|©|\d{{4}}|[<\[{{])|(?:\(c\)|©) *(?:\d{{4}}|copyright)|copyright (?!(?:{_PROSE_WORDS})s?\b)"
# A copyright statement ends at the line end or where the licence terms start. On a long line it ends at the first period.
_TERMS_START = "permission|redistribution|licen[cs]ed under|released under|distributed under|this|everyone|spdx"
_HOLDERS = rf"[^\n]{{0,160}}?(?=\n|\z|\b(?:{_TERMS_START})\b)|[^\n.]{{0,160}}\."
_COPYRIGHT = rf"(?:{_COPYRIGHT_MARKER})(?:{_HOLDERS})(?:\n{_OPTIONAL_PUNCTUATION}all rights reserved)?"
LINE_PREFIX_PATTERN = (
    rf"\n{_OPTIONAL_PUNCTUATION}?(?:{_COPYRIGHT}|(?:\d{{1,2}}|[a-h])[.)][ \t])"
)
PUNCTUATION = r"[^\p{L}\p{N}\n]+"


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Compute the canonical `length`, `opening` and `digest` for rows of `license_id` and `text`, dropping empty texts."""
    canonical = _canonicalise_wording(
        texts.select("license_id", _normalise_lines(col("text")).alias("wording"))
    )
    columns = (
        F.length("wording"),
        substring("wording", 1, PREFIX_CHARS),
        sha2("wording", 256),
    )
    return (
        canonical.filter("wording <> ''")
        .select("license_id", *columns)
        .toDF(*StructType.fromDDL(_CATALOGUE_SCHEMA).names)
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return a catalogue of the licences, headers and notices in `license_texts`."""
    short_entries = build_catalogue(
        create_literal_table(spark, known_texts(), "license_id STRING, text STRING")
    )
    return short_entries.union(
        create_literal_table(spark, known_digests(), _CATALOGUE_SCHEMA)
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one `<license_id>.txt` per licence, as in the SPDX licence list."""
    files = spark.read.text(path, wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        files.select(license_id.alias("license_id"), col("value").alias("text"))
    )


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with its `canonical_sha256`, `is_license_text` and the sorted `licenses` detected.

    `is_license_text` is true when the whole document matches a catalogue entry; notices quoted inside it are not
    listed. A null or blank text has the digest of the empty string and no licences. Texts are never truncated.
    If several licences share a canonical text, all are listed. Ids are handled by `deduplicate_by_id`, and empty
    input gives an empty result.

    Args:
        catalogue: Output of `build_catalogue`. Defaults to `builtin_catalogue`.
    """
    catalogue = (
        builtin_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    catalogue, n_digests = materialize_counted(catalogue.distinct())
    digests = catalogue.select("digest", "license_id")

    normalised = deduplicate_by_id(select_id_and_text(documents)).select(
        "doc_id", _normalise_lines(col("text")).alias("plain")
    )
    parts = array_distinct(
        concat(array("plain"), split("plain", "\n\n"), split("plain", "\n"))
    )
    segments = _canonicalise_wording(
        normalised.select("doc_id", posexplode(parts).alias("part_no", "wording"))
    )
    part_digest = array(sha2("wording", 256))
    candidates = when(
        col("part_no") == 0, concat(part_digest, _candidate_span_digests(catalogue))
    ).otherwise(part_digest)
    hashed = segments.select(
        "doc_id", "part_no", posexplode(candidates).alias("stretch_no", "digest")
    )
    joined = hashed.join(
        broadcast(digests) if n_digests <= MAX_BROADCAST_DIGESTS else digests,
        "digest",
        "left",
    )

    is_full_text = col("part_no") + col("stretch_no") == 0
    is_match = col("license_id").isNotNull()
    is_license_text = bool_or(is_full_text & is_match)
    full_matches = collect_set(when(is_full_text, col("license_id")))
    return (
        joined.filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            is_license_text.alias("is_license_text"),
            sort_array(
                when(is_license_text, full_matches).otherwise(collect_set("license_id"))
            ).alias("licenses"),
        )
    )


def _candidate_span_digests(catalogue: DataFrame) -> Column:
    """Return the digests of the spans in `wording` that have the same prefix and length as a long catalogue text."""
    prefixes = (
        catalogue.filter(col("length") >= LONG_TEXT_CHARS)
        .groupBy("opening")
        .agg(collect_set("length"))
    )
    lengths_by_prefix = dict(prefixes.limit(MAX_PREFIXES + 1).collect())
    if len(lengths_by_prefix) > MAX_PREFIXES:
        raise ValueError(
            f"the catalogue's long texts open in more than {MAX_PREFIXES} ways"
        )
    if not lengths_by_prefix:
        return array().cast("array<string>")

    def hash_span(span: Column) -> Column:
        span_lengths = from_json(
            lit(json.dumps(lengths_by_prefix)), "MAP<STRING, ARRAY<INT>>"
        )[span.substr(1, PREFIX_CHARS)]
        return transform(span_lengths, lambda length: sha2(left(span, length), 256))

    # Capture in a lookahead so spans can overlap. The first-character check skips the alternation at most positions.
    span_pattern = "|".join(
        f"{prefix}.{{0,{max(lengths) - PREFIX_CHARS}}}"
        for prefix, lengths in lengths_by_prefix.items()
    )
    first_chars = "".join({prefix[0] for prefix in lengths_by_prefix})
    spans = regexp_extract_all(
        concat(lit(" "), "wording"), lit(f" (?=[{first_chars}])(?=({span_pattern}))")
    )
    return flatten(transform(spans, hash_span))


def _normalise_lines(text: Column) -> Column:
    """Normalise text to lower-case words and numbers separated by single spaces, preserving line breaks."""
    lines = concat(lit("\n"), lower(coalesce(text, lit(""))))
    terms = replace(
        regexp_replace(lines, LINE_PREFIX_PATTERN, "\n"), lit("&"), lit(" and ")
    )
    spaced = regexp_replace(terms, PUNCTUATION, " ")
    return btrim(
        replace(replace(spaced, lit(" \n"), lit("\n")), lit("\n "), lit("\n")),
        lit(" \n"),
    )


def _canonicalise_wording(df: DataFrame) -> DataFrame:
    """Join the `_normalise_lines` output in `wording` into one line and standardise its spelling.

    A single regex check lets most texts skip the replacements.
    """
    one_line = concat(
        lit(" "), array_join(array_remove(split("wording", "\n"), ""), " ")
    )
    text = respelled = col("wording")
    for variant, standard in SPELLINGS.items():
        respelled = replace(respelled, lit(f" {variant}"), lit(f" {standard}"))
    standardised = when(text.rlike(f" (?:{'|'.join(SPELLINGS)})"), respelled).otherwise(
        text
    )
    return df.withColumn("wording", one_line).withColumn("wording", ltrim(standardised))
