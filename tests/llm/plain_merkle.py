"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from __future__ import annotations

from hashlib import sha256


def digest(*parts):
    return sha256("".join(part for part in parts if part).encode()).hexdigest()


def compute_leaf_hash(fields):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def tree(nodes):
    """Return the root hash and each leaf's inclusion proof, as (left, right) siblings from the bottom up."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> level
            proof.append(
                (nodes[index - 1], None)
                if index % 2
                else (None, next(iter(nodes[index + 1 : index + 2]), None))
            )
        nodes, level = [
            digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def fold(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def build_reference_manifest(rows):
    """Return (row, leaf hash, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [tree([compute_leaf_hash(row) for row in group]) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
