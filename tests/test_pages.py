"""User histories are paginated in a single pass over the rating cells."""

from __future__ import annotations

from starcast.operators.matrix import build_indexed_cells, rating_cells
from starcast.operators.neighbours import cell_pages, explode_pages
from starcast.sources import schemas
from tests.comparison import assert_same_rows
from tests.test_corating import random_ratings


def test_cells_are_read_once_when_pages_span_arrow_batches(spark, table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ratings = table(random_ratings(5), schemas.RATINGS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cells = build_indexed_cells(ratings)
    pages = cell_pages(cells.mapInArrow(count_rows, cells.schema))
    exploded_cells = explode_pages(pages, "user_id").selectExpr(
        "user_id", "neighbour_id AS business_id", "stars"
    )
    assert_same_rows(exploded_cells, rating_cells(ratings))
    assert pages.count() == pages.select("user_id", "page_no").distinct().count()
    assert rows_read.value == cells.count()
