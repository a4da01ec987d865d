"""Tests for the Merkle manifest against a pure-Python reference tree. The modified rows are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from starcast.llm.merkle import Manifest
from starcast.llm.veb import node_slots
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_edge_case_documents
from tests.llm.plain_merkle import compute_leaf_hash, build_reference_manifest

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)


def numbered(n_rows, get_lang=lambda _: "en"):
    return [(n, "web", get_lang(n), n, f"text {n}") for n in range(n_rows)]


def assert_matches_reference_tree(manifest, documents_df, rows):
    actual = [
        (*row[:4], list(map(tuple, row.proof)), *row[5:])
        for row in manifest.verify(documents_df).collect()
    ]
    assert_same_rows(
        actual,
        [
            (row[0], *merkle_fields, manifest.root, True)
            for row, *merkle_fields in build_reference_manifest(rows)
        ],
    )


@pytest.mark.parametrize("height", range(11))
def test_node_slots_follow_van_emde_boas_layout(height):
    def build_layout(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        subtrees = (
            build_layout(
                depth + top_levels, (index << top_levels) + child, levels - top_levels
            )
            for child in range(2**top_levels)
        )
        return sum(subtrees, build_layout(depth, index, top_levels))

    slots = [
        node_slots(height, height - depth, np.array([index]))[0]
        for depth, index in build_layout(0, 0, height + 1)
    ]
    assert slots == list(range(2 ** (height + 1) - 1))


@pytest.mark.parametrize("block_height", [2, 10])
def test_edge_cases_match_reference_tree(
    spark, table, cluttered, tmp_path, block_height
):
    rows = [
        (doc_id, source, lang, text and len(text) or None, text)
        for doc_id, text, lang, source in generate_edge_case_documents()
    ]
    rows += [
        rows[3],
        rows[3],
        (rows[4][0], "", "", 0, ""),
        (None, None, None, None, None),
        (None, "-", "é", 1, "1:a"),
    ]
    rows += [(900, "a", "￿", 1, "x"), (901, "a", "😀", 1, "long " * 1_000_000)]
    documents_df = cluttered(table(rows, DOCUMENTS_SCHEMA)).repartition(5)
    Manifest.build(documents_df, str(tmp_path), block_height=block_height)
    assert_matches_reference_tree(
        Manifest.load(spark, str(tmp_path)), documents_df, rows
    )


@pytest.mark.parametrize(
    "rows",
    [numbered(1), numbered(17), numbered(5, str)],
    ids=["alone", "one_over", "all_apart"],
)
def test_nodes_without_siblings(table, tmp_path, rows):
    documents_df = table(rows, DOCUMENTS_SCHEMA)
    manifest = Manifest.build(documents_df, str(tmp_path), block_height=2)
    assert_matches_reference_tree(manifest, documents_df, rows)
    assert (manifest.root == compute_leaf_hash(rows[0])) == (len(rows) == 1)


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_rows_with_null_id_get_separate_leaves(table, tmp_path, monkeypatch):
    monkeypatch.setattr("starcast.operators.ordering.MAX_WINDOW_ROWS", 10)
    rows = numbered(60) + [(None, "web", "en", 4, "copy")] * 40
    assert_matches_reference_tree(
        Manifest.build(table(rows, DOCUMENTS_SCHEMA), str(tmp_path), block_height=4),
        table(rows, DOCUMENTS_SCHEMA),
        rows,
    )


def test_only_unchanged_rows_are_verified(table, tmp_path):
    rows = numbered(40, lambda n: "de" if n % 3 else "en")
    manifest = Manifest.build(
        table(rows, DOCUMENTS_SCHEMA), str(tmp_path), block_height=3
    )
    modified_rows = [
        (1, "web", "de", 1, "text 1 "),
        (2, "web", "en", 2, "text 2"),
        (3, None, "en", 3, "text 3"),
    ]
    result_df = manifest.verify(
        table(
            [rows[7], rows[39], rows[39], *modified_rows, (99, *rows[0][1:])],
            DOCUMENTS_SCHEMA,
        )
    )
    expected = [
        (7, True, True),
        (39, True, True),
        (39, False, False),
        (99, False, False),
    ]
    expected += [(row[0], True, False) for row in modified_rows]
    assert_same_rows(
        result_df.select("doc_id", isnotnull("proof"), "verified"), expected
    )


def test_changes_since_matches_multiset_difference(table, tmp_path):
    duplicate_row = (None, "web", None, 4, "copy")
    before = numbered(24, lambda n: "de" if n % 2 else "en") + [duplicate_row] * 4
    modified_rows = [(0, "web", "en", 0, ""), (1, "web", "fr", 1, "text 1")]
    after = [
        *modified_rows,
        *before[2:],
        *[duplicate_row] * 4,
        before[9],
        (50, *duplicate_row[1:]),
    ]
    after.remove(before[22])
    versions = [before, after, []]
    manifests = [
        Manifest.build(
            table(rows, DOCUMENTS_SCHEMA), f"{tmp_path}/{len(rows)}", block_height=2
        )
        for rows in versions
    ]
    for new, old in [(1, 0), (1, 1), (0, 2), (2, 1)]:
        row_counts = Counter(versions[new]), Counter(versions[old])
        added, removed = (
            Counter(row[0] for row in (left - right).elements())
            for left, right in (row_counts, row_counts[::-1])
        )
        expected = [
            (doc_id, added[doc_id], removed[doc_id]) for doc_id in added + removed
        ]
        assert_same_rows(manifests[new].changes_since(manifests[old]), expected)
    with pytest.raises(ValueError, match="same fields"):
        manifests[1].changes_since(replace(manifests[0], fields=["doc_id"]))


def test_empty_dataset_has_no_root_and_verifies_no_rows(table, tmp_path):
    manifest = Manifest.build(table([], DOCUMENTS_SCHEMA), str(tmp_path))
    assert (
        manifest.root is None
        and manifest.verify(table([], DOCUMENTS_SCHEMA)).collect() == []
    )
    assert_same_rows(
        manifest.verify(table(numbered(1), DOCUMENTS_SCHEMA)),
        [(0, None, None, None, None, None, False)],
    )
