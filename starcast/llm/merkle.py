"""A Merkle manifest: one root digest that commits to a whole dataset, and a short inclusion proof for each row.

Each group of rows has its own tree, and the trees' subroots are the leaves of a top tree. A tree is stored in tiers
of blocks. A block is an aligned subtree in van Emde Boas order (`veb`), and the roots of one tier's blocks are the
leaves of the next. Trees are built bottom-up and proofs top-down, so a task holds one block at a time regardless
of group size.

    manifest = Manifest.build(documents, "manifests/v1")
    altered = Manifest.load(spark, "manifests/v1").verify(documents_today).where("NOT verified")
    changes = Manifest.build(documents_today, "manifests/v2").changes_since(manifest)
"""

from __future__ import annotations

import math
from binascii import hexlify
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
)

from starcast.llm.arrays import to_binary
from starcast.llm.tasks import ship_package
from starcast.llm.veb import DIGEST_DTYPE, HEX_DIGITS, Subtree
from starcast.operators.ordering import (
    with_surrogate_key,
    with_group_index,
    with_row_index,
)
from starcast.storage.filesystem import read_json, write_json
from starcast.storage.scratch import materialize, short_lived_scratch

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The left or right sibling digest at each level, from leaf to root. Both are null for a node without a sibling.
PROOF_SCHEMA = "ARRAY<STRUCT<left: STRING, right: STRING>>"

_BLOCK_SCHEMA = "tree BIGINT, block_no BIGINT, n_blocks BIGINT, height BIGINT, n_leaves BIGINT, nodes BINARY, root STRING"
_BLOCK_KEY = ["tree", "block_no"]
_ROW_KEY = ["key", "copy_no"]
_TOP_TREE_ID = -1


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each field as "<UTF-8 byte length>:<value>", or "-" if null."""
    parts = []
    for value in (col(name).cast("string") for name in fields):
        parts += [
            coalesce(concat(octet_length(value).cast("string"), lit(":")), lit("-")),
            value,
        ]
    return sha2(concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof (`PROOF_SCHEMA`). Verifying needs only this and the published root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat_ws("", step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of the sibling digests in a proof (`PROOF_SCHEMA`), concatenated from leaf to root."""
    return sha2(
        array_join(
            transform(proof, lambda step: coalesce(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    Attributes:
        root: The dataset's root digest, or None if it has no rows.
        group_tiers, tiers: Number of tiers in the group trees, and the total including the top tree.
    """

    spark: SparkSession
    path: str
    root: str | None
    fields: Sequence[str]
    block_height: int
    group_tiers: int
    tiers: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group_col: str = "lang",
        block_height: int = 10,
    ) -> Manifest:
        """Write a manifest of `documents` to a new directory, metadata last so that a partial write cannot be loaded.

        Every row is a leaf, including duplicates and rows with a null id. A group's leaves are sorted by `doc_id`
        (nulls first), then digest; groups are sorted bytewise (nulls first). Nodes are hashed in pairs, and an unpaired
        last node alone, until one remains. Null and empty fields hash differently. Texts are hashed in full where they
        are read, so only digests are shuffled. Columns other than those named are ignored.

        Args:
            block_height: A block has up to `2 ** block_height` leaves. Does not affect digests or proofs.
        """
        if not 1 <= block_height <= 16:
            raise ValueError("block_height must lie between 1 and 16")
        spark = documents.sparkSession
        with short_lived_scratch(spark):
            # Wrap the group in a struct to make the join null-safe.
            leaves = _build_leaves(
                documents,
                fields,
                struct(col(group_col).cast("string").alias("name")).alias("group"),
            )
            ranked = with_row_index(
                leaves, ["group.name", "key.doc_id", "leaf", "serial"]
            )
            group_ranges = ranked.groupBy("group").agg(
                F.min("row_index").alias("first"), count("*").alias("width")
            )
            trees = with_row_index(group_ranges, ["first"], "tree")
            positioned = ranked.join(trees, "group").withColumn(
                "position", col("row_index") - col("first")
            )
            n_trees, max_width = trees.agg(count("*"), F.max("width")).first()

            group_tiers = max(1, _tier_count(max_width or 1, block_height))
            tiers = group_tiers + _tier_count(n_trees or 1, block_height)
            subroots = _store_tiers(positioned, path, range(group_tiers), block_height)
            top_leaves = _assign_to_top_tree(subroots).withColumn("width", lit(n_trees))
            root_row = _store_tiers(
                top_leaves, path, range(group_tiers, tiers), block_height
            ).head()

            entries = _with_copy_no(positioned).join(
                subroots.select("tree", col("leaf").alias("subroot")), "tree"
            )
            entries.select(
                *_ROW_KEY, "group", "tree", "position", "leaf", "subroot"
            ).write.parquet(f"{path}/entries")
        layout = {
            "block_height": block_height,
            "group_tiers": group_tiers,
            "tiers": tiers,
        }
        write_json(
            spark,
            f"{path}/manifest.json",
            {"root": root_row and root_row["leaf"], "fields": list(fields), **layout},
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(spark, path, **read_json(spark, f"{path}/manifest.json"))

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify all or some of a dataset's rows, returning each row's `doc_id` and its manifest entry.

        The entry consists of `leaf`, `subroot`, `root` and `proof`. `folded_root` is recomputed from the current row
        and the proof, and `verified` is true if it equals `root`. A row missing from the manifest has no leaf or proof
        and fails verification. Rows with a duplicate id are matched to that id's leaves in digest order, so changing
        one can make the others fail too. Empty input gives an empty result.
        """
        current = _with_copy_no(_build_leaves(documents, self.fields)).select(
            *_ROW_KEY, col("leaf").alias("claimed")
        )
        entries = self._entries().drop("group")
        joined = materialize(
            current.join(entries, _ROW_KEY, "left")
            .select("key.doc_id", "*")
            .drop(*_ROW_KEY)
        )
        in_manifest = col("tree").isNotNull()
        with_proofs = self._with_proofs(joined.filter(in_manifest), tier=0)
        rows = with_proofs.unionByName(
            joined.filter(~in_manifest), allowMissingColumns=True
        )
        root = lit(self.root).cast("string").alias("root")
        computed_root = compute_root_from_proof("claimed", "proof")
        result = rows.select(
            "doc_id",
            "leaf",
            "subroot",
            root,
            "proof",
            computed_root.alias("folded_root"),
        )
        return result.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the `doc_id` of every row that differs between two datasets, using only their manifests.

        For each id, `n_added` counts rows found only in this dataset and `n_removed` those only in `previous`, so an
        updated row counts in both. Rows with a null id are counted together. Blocks with the same root hold the same
        rows, so only the leaves of other blocks are compared. An insert or delete shifts all later blocks in its
        group, so this pruning works best for updates and appends. Either dataset may be empty.
        """
        if list(self.fields) != list(previous.fields) or "doc_id" not in self.fields:
            raise ValueError(
                "both manifests must digest the same fields, doc_id among them"
            )
        sides = {1: self, -1: previous}
        sign = col("sign")

        def union_with_sign(read: Callable[[Manifest], DataFrame]) -> DataFrame:
            return DataFrame.union(
                *(
                    read(side).withColumn("sign", lit(value))
                    for value, side in sides.items()
                )
            )

        blocks = union_with_sign(
            lambda side: _read_tier(side.spark, side.path, 0).select(
                *_BLOCK_KEY, "root"
            )
        )
        unmatched = (
            blocks.groupBy("root")
            .agg(F.sum(sign).alias("surplus"))
            .filter("surplus <> 0")
        )
        changed = materialize(
            blocks.join(unmatched, "root").select("sign", *_BLOCK_KEY)
        )
        entries = union_with_sign(
            lambda side: side._entries().withColumn("block_no", side._block_no())
        )
        leaves = (
            entries.join(changed, changed.columns)
            .groupBy("key.doc_id", "leaf")
            .agg(F.sum(sign).alias("sign"))
        )
        n_added, n_removed = (F.sum(greatest(delta, lit(0))) for delta in (sign, -sign))
        return (
            leaves.filter(sign != 0)
            .groupBy("doc_id")
            .agg(n_added.alias("n_added"), n_removed.alias("n_removed"))
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/entries")

    def _block_no(self) -> Column:
        return shiftright("position", self.block_height)

    def _with_proofs(self, leaves: DataFrame, tier: int) -> DataFrame:
        """Add a `proof` column. Each row must identify a distinct leaf of the tier by `tree` and `position`."""
        if tier == self.tiers:
            return leaves.withColumn("proof", array().cast(PROOF_SCHEMA))
        leaves = leaves.withColumn("block_no", self._block_no())
        roots = leaves.select("tree", col("block_no").alias("position")).distinct()
        if tier + 1 == self.group_tiers:
            root_proofs = self._with_proofs(
                _assign_to_top_tree(roots), tier + 1
            ).selectExpr("position", "0L", "proof")
        else:
            root_proofs = self._with_proofs(roots, tier + 1).select(
                "tree", "position", "proof"
            )
        blocks = _read_tier(self.spark, self.path, tier).join(
            materialize(root_proofs.toDF(*_BLOCK_KEY, "above")), _BLOCK_KEY
        )
        ship_package(self.spark)
        schema = leaves.withColumn("proof", lit(None).cast(PROOF_SCHEMA)).schema
        return (
            leaves.groupBy(*_BLOCK_KEY)
            .cogroup(blocks.groupBy(*_BLOCK_KEY))
            .applyInArrow(_build_block_proofs, schema)
        )


def _build_leaves(
    documents: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Compute each row's leaf digest. `serial` is only a tie-breaker for sorting duplicate rows."""
    key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    return with_surrogate_key(
        documents.select(key, leaf_digest(fields).alias("leaf"), *extra_cols), "serial"
    )


def _with_copy_no(leaves: DataFrame) -> DataFrame:
    return with_group_index(leaves, "key", ["leaf", "serial"]).withColumnRenamed(
        "group_index", "copy_no"
    )


def _tree_height(n_leaves: int) -> int:
    return (n_leaves - 1).bit_length()


def _tier_count(n_leaves: int, block_height: int) -> int:
    return math.ceil(_tree_height(n_leaves) / block_height)


def _assign_to_top_tree(subroots: DataFrame) -> DataFrame:
    return subroots.withColumns(
        {"tree": lit(_TOP_TREE_ID).cast("long"), "position": col("tree")}
    )


def _read_tier(spark: SparkSession, path: str, tier: int) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/tier_{tier}")


def _store_tiers(
    leaves: DataFrame, path: str, tiers: range, block_height: int
) -> DataFrame:
    """Build and write tiers from rows of `tree`, `position`, `leaf` and tree `width`. Return the last tier's roots."""

    def build_block(block_leaves: pa.Table) -> pa.Table:
        tree, block_no, width = (
            block_leaves[name][0].as_py() for name in (*_BLOCK_KEY, "width")
        )
        digests = bytes.fromhex(
            "".join(block_leaves.sort_by("position")["leaf"].to_pylist())
        )
        block = Subtree.over(digests, min(block_height, _tree_height(width)))
        metadata = {
            "tree": tree,
            "block_no": block_no,
            "n_blocks": -(-width >> block_height),
        }
        return pa.Table.from_pylist(
            [
                {
                    **metadata,
                    **block._asdict(),
                    "nodes": block.nodes.tobytes(),
                    "root": block.root,
                }
            ]
        )

    spark = leaves.sparkSession
    block_no = shiftright("position", block_height).alias("block_no")
    ship_package(spark)
    for tier in tiers:
        by_block = leaves.select("tree", block_no, "position", "leaf", "width").groupBy(
            *_BLOCK_KEY
        )
        by_block.applyInArrow(build_block, _BLOCK_SCHEMA).write.parquet(
            f"{path}/tier_{tier}"
        )
        blocks = _read_tier(spark, path, tier)
        leaves = blocks.selectExpr(
            "tree", "block_no AS position", "root AS leaf", "n_blocks AS width"
        )
    return leaves


def _build_block_proofs(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Build a proof for each given leaf of one block: its siblings within the block, then the block root's proof."""
    height, n_leaves, nodes = (blocks[name][0].as_py() for name in Subtree._fields)
    block = Subtree(height, n_leaves, np.frombuffer(nodes, DIGEST_DTYPE))
    root_proof = blocks["above"][0].values
    hex_digests = to_binary(
        np.frombuffer(hexlify(nodes), np.uint8),
        np.arange(len(block.nodes) + 1) * HEX_DIGITS,
    )
    sibling_indices = (
        side.ravel()
        for side in block.siblings(leaves["position"].to_numpy() % 2**height)
    )
    siblings = [
        hex_digests.view(pa.string()).take(pa.array(side, mask=side < 0))
        for side in sibling_indices
    ]
    steps = pa.concat_arrays(
        [
            root_proof,
            pa.StructArray.from_arrays(siblings, ["left", "right"]).cast(
                root_proof.type
            ),
        ]
    )
    local_paths = len(root_proof) + np.arange(len(leaves) * height).reshape(
        len(leaves), height
    )
    paths = np.hstack(
        (local_paths, np.tile(np.arange(len(root_proof)), (len(leaves), 1)))
    )
    proofs = pa.ListArray.from_arrays(
        np.arange(len(leaves) + 1) * paths.shape[1], steps.take(paths.ravel())
    )
    return leaves.append_column("proof", proofs)
