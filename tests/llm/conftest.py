"""Fixtures covering every edge case for which the operators define a result."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    generate_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_dir(table, tmp_path_factory):
    """Write the rows from `generate_edge_case_documents` to Parquet and return the data directory."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    table(generate_edge_case_documents(), DOCUMENTS_SCHEMA).repartition(
        3
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def cluttered():
    """Add non-orderable map columns whose names collide with the operators' internal columns."""
    return lambda df: df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, create_map(lit("k"), lit(1)))
    )


@pytest.fixture(scope="session")
def unruly_documents(table, cluttered):
    """Edge-case documents with conflicting columns, plus duplicate and null ids that `deduplicate_by_id` drops."""
    rows = generate_edge_case_documents()
    extra_rows = [
        rows[3],
        rows[3],
        (rows[4][0], "", *rows[4][2:]),
        (None, *rows[5][1:]),
        (None, None, None, None),
    ]
    return cluttered(table(extra_rows + rows, DOCUMENTS_SCHEMA))


@pytest.fixture(scope="session")
def no_documents(table):
    return table([], DOCUMENTS_SCHEMA)
