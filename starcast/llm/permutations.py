"""Approximate maximum inner product search (MIPS) with a permutation index (Amato and Savino, 2008).

Each vector is encoded as a ranked list of its nearest pivots. Vectors with similar directions have similar rankings,
as measured by Spearman's footrule. Rows are sorted by nearest pivot and partitioned into equal-sized shards. Each shard
stores a posting list per pivot, containing the rows that rank it, from which a query's footrule distances are computed.
The closest candidates are reranked by exact inner product.

A query is routed only to the shards of its nearest pivots. The number of pivots to probe is calibrated against brute
force: few for clustered vectors, all for unstructured data. To avoid task skew, dense clusters span multiple shards
and the queries for a hot shard are split into blocks.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from starcast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    parent_row_indices,
    concat_ranges,
    run_starts,
    to_binary,
)
from starcast.llm.inputs import deduplicate_by_id
from starcast.llm.tasks import ship_package
from starcast.operators.ordering import top_n_per_group, with_row_index
from starcast.storage.filesystem import read_json, write_json
from starcast.storage.scratch import materialize

_ENCODED_SCHEMA = "vec_id BIGINT, vector BINARY, permutation ARRAY<SMALLINT>"
_SHARD_ROWS_SCHEMA = "shard BIGINT, vec_id BIGINT, vector BINARY"
_POSTINGS_SCHEMA = "shard BIGINT, pivot SMALLINT, rows BINARY, leads BINARY"
_SEARCH_RESULT_SCHEMA = (
    "query_id BIGINT, vec_id BIGINT, score DOUBLE, reach BIGINT, depth DOUBLE"
)
_MATMUL_BATCH_ROWS = 1024


@dataclass(frozen=True)
class PermutationSettings:
    """Configuration for a permutation index.

    Attributes:
        pivots: Number of pivots, selected from `sample_rows` rows sampled by id hash. A query scans at least the
            rows of one pivot, so larger tables need more pivots.
        prefix: Number of nearest pivots used to encode a vector.
        shard_rows, block_queries: Approximate number of rows and queries compared per task.
        target_recall: Recall that `SearchSettings` are calibrated for, using brute force on `trial_queries` queries.
    """

    pivots: int = 1024
    prefix: int = 96
    sample_rows: int = 4096
    shard_rows: int = 4096
    block_queries: int = 4096
    target_recall: float = 0.96
    trial_queries: int = 200
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 1 <= self.prefix <= self.pivots <= 1 << 15
            or not 0 < self.target_recall <= 1
        ):
            raise ValueError(
                "expected 1 <= prefix <= pivots <= 32768, and target_recall in (0, 1]"
            )


class SearchSettings(NamedTuple):
    """Search parameters that trade cost for recall. The defaults give a brute-force search.

    Attributes:
        share: Fraction of each probed shard to rerank.
        reach: Number of nearest pivots whose shards a query probes. None probes all shards.
    """

    share: float = 1.0
    reach: int | None = None


@dataclass(frozen=True)
class PermutationIndex:
    """Approximate nearest neighbour index over `vec_id` and `embedding` rows.

    Null, empty and zero vectors, and those with a null or non-finite component, are excluded from both index and queries.
    Vectors of different dimensions are compared as if zero-padded. Ids are handled by `deduplicate_by_id`. An empty
    index returns no results.

    Attributes:
        rows, files: Vectors and posting lists, keyed by shard.
        pivots: Pivot vectors, ordered so that similar pivots are adjacent and share shards.
        cell_sizes: Row count per nearest pivot.
    """

    rows: DataFrame
    files: DataFrame
    pivots: np.ndarray
    cell_sizes: np.ndarray
    settings: PermutationSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: PermutationSettings = PermutationSettings()
    ) -> PermutationIndex:
        """Select pivots from a bounded sample, shard the rows and build each shard's posting lists."""
        ship_package(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        dimension = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = (
            _sample_rows(valid_vectors, settings.sample_rows, settings.seed)
            .toArrow()
            .sort_by("vec_id")
        )
        unit_vectors, _ = _normalise_vectors(
            _to_padded_matrix(sample["embedding"].combine_chunks(), dimension)
        )
        pivots = _order_by_nearest_neighbour(
            _sample_farthest_points(unit_vectors, settings.pivots)
        )

        encoded = materialize(_encode_vectors(valid_vectors, pivots, settings.prefix))
        cell = col("permutation")[0]
        cell_sizes = np.zeros(len(pivots), np.int64)
        for pivot, size in encoded.groupBy(cell).count().collect():
            cell_sizes[pivot] = size
        n_rows = max(1, int(cell_sizes.sum()))
        shard = expr(
            f"row_index * {math.ceil(n_rows / settings.shard_rows)} DIV {n_rows}"
        )
        sharded = with_row_index(encoded, [cell, "vec_id"]).withColumn("shard", shard)
        postings = (
            sharded.select("shard", "vec_id", "permutation")
            .groupBy("shard")
            .applyInArrow(_build_shard_postings, _POSTINGS_SCHEMA)
        )
        return cls(
            sharded.select("shard", "vec_id", "vector"),
            materialize(postings),
            pivots,
            cell_sizes,
            settings,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        self.rows.write.parquet(f"{path}/rows")
        self.files.write.parquet(f"{path}/files")
        arrays = {
            "pivots": self.pivots.tolist(),
            "shape": self.pivots.shape,
            "cell_sizes": self.cell_sizes.tolist(),
        }
        write_json(
            self.rows.sparkSession,
            f"{path}/index.json",
            {"settings": asdict(self.settings), **arrays},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        ship_package(spark)
        metadata = read_json(spark, f"{path}/index.json")
        return cls(
            spark.read.schema(_SHARD_ROWS_SCHEMA).parquet(f"{path}/rows"),
            spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/files"),
            np.reshape(metadata["pivots"], metadata["shape"]),
            np.array(metadata["cell_sizes"], np.int64),
            PermutationSettings(**metadata["settings"]),
        )

    @property
    def n_rows(self) -> int:
        return int(self.cell_sizes.sum())

    @property
    def n_shards(self) -> int:
        return max(1, math.ceil(self.n_rows / self.settings.shard_rows))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        search_settings: SearchSettings | None = None,
    ) -> DataFrame:
        """Return the top `k` matches found per query, excluding its own id: `query_id`, `rank`, `vec_id` and `score`.

        `score` is the double-precision inner product of the original vectors. Ties are broken by ascending id.

        Args:
            search_settings: Defaults to the result of `calibrate` for these queries. Pass it to skip that full scan.
        """
        encoded = self._encoded_queries(queries)
        neighbours = self._nearest(
            encoded, k, search_settings or self._calibrated(encoded, k)
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def calibrate(self, queries: DataFrame, k: int = 20) -> SearchSettings:
        """Return search settings that achieve `target_recall` on a sample of the queries."""
        return self._calibrated(self._encoded_queries(queries), k)

    def visits(
        self, queries: DataFrame, search_settings: SearchSettings, k: int = 20
    ) -> DataFrame:
        """Estimate search cost by returning one row per `query_id` and `shard` that would be probed."""
        return self._routed(
            self._encoded_queries(queries), k, search_settings.reach
        ).selectExpr("vec_id AS query_id", "shard")

    def recall(self, queries: DataFrame, k: int = 20) -> float | None:
        """Return the recall@k of `search` against brute force, or None if there are no true neighbours."""
        approximate = materialize(self.search(queries, k)).select(
            "query_id", "vec_id", lit(1.0).alias("hit")
        )
        exact_with_hits = self.search(queries, k, SearchSettings()).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return exact_with_hits.agg(avg(coalesce("hit", lit(0.0)))).first()[0]

    def _encoded_queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _encode_vectors(
                _filter_valid_vectors(queries), self.pivots, self.settings.prefix
            )
        )

    def _calibrated(self, queries: DataFrame, k: int) -> SearchSettings:
        """Calibrate settings, giving up to 25% of the allowed recall loss to shard pruning and the rest to shortlisting."""
        sample = _sample_rows(queries, self.settings.trial_queries, self.settings.seed)
        target = self.settings.target_recall
        exact = (
            self._nearest(sample, k, SearchSettings())
            .select("reach", "depth")
            .toArrow()
        )
        if len(exact) == 0:
            return SearchSettings()
        probe_counts = exact["reach"].to_numpy()
        depths = exact["depth"].to_numpy()
        n_probes = int(
            np.sort(probe_counts)[math.ceil((3 + target) / 4 * len(exact)) - 1]
        )
        rerank_fraction = float(
            np.sort(depths[probe_counts <= n_probes])[
                math.ceil(target * len(exact)) - 1
            ]
        )
        return SearchSettings(
            rerank_fraction, n_probes if n_probes <= self.settings.prefix else None
        )

    def _spans(self) -> np.ndarray:
        """Return the first and last shard of each pivot's rows. A pivot with no rows maps to an adjacent pivot's shard."""
        bounds = sizes_to_offsets(self.cell_sizes)
        row_ranges = np.column_stack(
            (bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 1))
        )
        return np.minimum(
            row_ranges * self.n_shards // max(1, self.n_rows), self.n_shards - 1
        )

    def _routed(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        """Explode queries to one row per probed `shard`. Probe all shards if one might be too small for `k` results."""
        shards = sequence(lit(0).cast("long"), lit(self.n_shards - 1).cast("long"))
        if n_probes is not None and k < self.n_rows // self.n_shards:
            spans = from_json(
                lit(json.dumps(self._spans().tolist())), "ARRAY<ARRAY<BIGINT>>"
            )
            query_spans = transform(
                F.slice("permutation", 1, n_probes),
                lambda pivot: spans[pivot.cast("int")],
            )
            shards = array_distinct(
                flatten(transform(query_spans, lambda span: sequence(span[0], span[1])))
            )
        return queries.withColumn("shard", explode(shards))

    def _nearest(
        self, queries: DataFrame, k: int, search_settings: SearchSettings
    ) -> DataFrame:
        def group_by_tile(df: DataFrame) -> GroupedData:
            # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
            n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            return (
                df.drop("n_blocks")
                .repartition(n_partitions, "shard", "block")
                .groupBy("shard", "block")
            )

        routed_queries = self._routed(queries, k, search_settings.reach)
        n_blocks = col("n_blocks")
        blocks_needed = ceil(F.count("*") / self.settings.block_queries).alias(
            "n_blocks"
        )
        block_counts = materialize(routed_queries.groupBy("shard").agg(blocks_needed))
        probed_shards = self.rows.unionByName(
            self.files, allowMissingColumns=True
        ).join(block_counts, "shard")
        replicated_shards = probed_shards.withColumn(
            "block", explode(sequence(lit(0), n_blocks - 1))
        )
        query_blocks = routed_queries.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64("vec_id"), n_blocks)
        )
        search_tile = partial(_search_tile, self._spans(), k, search_settings.share)
        candidates = (
            group_by_tile(replicated_shards)
            .cogroup(group_by_tile(query_blocks))
            .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        )
        return top_n_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k
        ).withColumnRenamed("rank_no", "rank")


def build_postings(permutations: np.ndarray) -> pa.Table:
    """Build a posting list per `pivot`: the `rows` that rank it and their `leads` (prefix length minus 0-based rank)."""
    prefix_length = permutations.shape[1]
    order = np.argsort(permutations.ravel(), kind="stable")
    pivots = permutations.ravel().take(order)
    bounds = np.append(run_starts(pivots), len(order))
    rows = (order // prefix_length).astype("<u4")
    weights = (prefix_length - order % prefix_length).astype("<u2")
    return pa.table(
        {
            "pivot": pivots[bounds[:-1]],
            "rows": to_binary(rows, bounds),
            "leads": to_binary(weights, bounds),
        }
    )


class InvertedFiles:
    """One shard's `build_postings` output as a dense pivot-by-row matrix of rank weights (`leads`), 0 where absent."""

    def __init__(self, postings: pa.Table, n_pivots: int) -> None:
        (rows, bounds), (weights, _) = from_binary(
            postings["rows"], "<u4"
        ), from_binary(postings["leads"], "<u2")
        prefix_length = int(weights.max())
        self.farthest = prefix_length * (prefix_length + 1)
        self._file_of = np.full(n_pivots, len(postings))
        self._file_of[postings["pivot"].to_numpy()] = np.arange(len(postings))
        self._leads = np.zeros(
            (len(postings) + 1, rows.max() + 1), np.min_scalar_type(prefix_length)
        )
        self._leads[parent_row_indices(np.diff(bounds)), rows] = weights
        self._own_leads = (
            np.arange(prefix_length, 0, -1)
            .astype(self._leads.dtype)[:, None]
            .repeat(rows.max() + 1, axis=1)
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance to each row, ranking missing pivots just past the end of the prefix.

        Disjoint prefixes have the maximum distance, `farthest`. Each shared pivot subtracts twice the smaller of its
        two rank weights, so only the posting lists of the query's pivots are read.
        """
        weights = self._leads.take(self._file_of.take(permutation), axis=0)
        np.minimum(weights, self._own_leads, out=weights)
        return self.farthest - 2 * weights.sum(
            axis=0, dtype=np.min_scalar_type(self.farthest)
        )


def _build_shard_postings(shard: pa.Table) -> pa.Table:
    postings = build_postings(_decode_permutations(shard.sort_by("vec_id")))
    return postings.add_column(0, "shard", pa.repeat(shard["shard"][0], len(postings)))


def _search_tile(
    spans: np.ndarray, k: int, share: float, shard: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's top `k` in the shard, with the minimum `reach` and rerank fraction (`depth`) to retrieve each."""
    columns = [
        [np.empty(0, dtype)] for dtype in (np.int64, np.int64, float, np.int64, float)
    ]
    if len(shard) and len(block):
        ids, vectors = _decode_vectors(
            shard.filter(shard["pivot"].is_null()).sort_by("vec_id")
        )
        postings = InvertedFiles(shard.filter(shard["pivot"].is_valid()), len(spans))
        norms = _normalise_vectors(vectors)[1]
        shard_id = shard["shard"][0].as_py()
        permutations = _decode_permutations(block)
        in_shard = ((spans[:, 0] <= shard_id) & (shard_id <= spans[:, 1]))[permutations]
        probe_counts = (
            np.where(
                in_shard.any(axis=1), in_shard.argmax(axis=1), permutations.shape[1]
            )
            + 1
        )
        n_reranked = min(len(ids), max(4 * k, math.ceil(share * len(ids))))
        for query_id, vector, permutation, n_probes in zip(
            *_decode_vectors(block), permutations, probe_counts
        ):
            # Footrule distance only approximates the angle, so scale by the row's norm to estimate the inner product.
            estimates = norms * np.sqrt(
                1 - postings.footrule(permutation) / np.float32(postings.farthest + 1)
            )
            shortlist = np.flatnonzero(
                (estimates >= np.partition(estimates, -n_reranked)[-n_reranked])
                & (ids != query_id)
            )
            scores = np.einsum("ij,j->i", vectors.take(shortlist, axis=0), vector)
            top_k = np.argsort(-scores, kind="stable")[:k]
            estimated_ranks = len(shortlist) - np.sort(
                estimates[shortlist]
            ).searchsorted(estimates[shortlist[top_k]], "right")
            results = (
                query_id.repeat(len(top_k)),
                ids[shortlist[top_k]],
                scores[top_k],
                n_probes.repeat(len(top_k)),
            )
            for column, values in zip(
                columns, (*results, (estimated_ranks + 1) / len(ids))
            ):
                column.append(values)
    return pa.table(
        list(map(np.concatenate, columns)),
        names=["query_id", "vec_id", "score", "reach", "depth"],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(df, "vec_id").filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _sample_rows(df: DataFrame, count: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(count)


def _to_padded_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack embeddings into a zero-padded matrix. Drop components past `dimension`, which would only multiply zeros."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimension)))
    matrix[parent_row_indices(sizes), concat_ranges(0, sizes)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimension]


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the original L2 norms."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _sample_farthest_points(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by greedy farthest-point sampling, so that dense clusters get few pivots."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _order_by_nearest_neighbour(unit_vectors: np.ndarray) -> np.ndarray:
    """Order vectors by greedy nearest-neighbour traversal, which keeps vectors of the same cluster adjacent."""
    order = []
    visited = np.zeros(len(unit_vectors), bool)
    for _ in range(len(unit_vectors)):
        order.append(
            np.where(
                visited, -np.inf, unit_vectors @ unit_vectors[order[-1] if order else 0]
            ).argmax()
        )
        visited[order[-1]] = True
    return unit_vectors[order]


def _encode_vectors(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    prefix_length = min(prefix_length, len(pivots))

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = _to_padded_matrix(batch["embedding"], pivots.shape[1])
        nearest_pivots = np.argsort(-_normalise_vectors(matrix)[0] @ pivots.T, axis=1)[
            :, :prefix_length
        ].astype(np.int16)
        row_offsets = np.arange(len(batch) + 1)
        packed = to_binary(matrix.ravel(), row_offsets * matrix.shape[1])
        permutations = pa.ListArray.from_arrays(
            row_offsets * prefix_length, nearest_pivots.ravel()
        )
        return pa.record_batch(
            [batch["vec_id"], packed, permutations],
            names=["vec_id", "vector", "permutation"],
        )

    return vectors.mapInArrow(
        lambda batches: (
            encode_batch(batch.slice(start, _MATMUL_BATCH_ROWS))
            for batch in batches
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS)
        ),
        _ENCODED_SCHEMA,
    )


def _decode_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), from_binary(table["vector"], float)[0].reshape(
        len(table), -1
    )


def _decode_permutations(table: pa.Table) -> np.ndarray:
    return (
        table["permutation"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )
