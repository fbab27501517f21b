"""Single-process reference implementation for validating the distributed Merkle manifest."""

from __future__ import annotations

from hashlib import sha256
from itertools import batched, groupby

Proof = list[tuple[str, str]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def compute_root_from_proof(node: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings + node + right_siblings)
    return node


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[Proof]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], offset = divmod(positions[leaf_index], fanout)
            group = groups[positions[leaf_index]]
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes = [digest("".join(group)) for group in groups]
    return nodes[0], proofs


def build_manifest(
    rows: list[dict], fanout: int = 16
) -> list[tuple[dict, str, str, str, Proof]]:
    """Return (row, leaf, subroot, root, proof) for every row."""

    def source_key(row: dict) -> tuple:
        return row["source"] is not None, (row["source"] or "").encode()

    def sort_key(row: dict) -> tuple:
        return (
            source_key(row),
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group) for _, group in groupby(sorted(rows, key=sort_key), source_key)
    ]
    trees = [
        build_merkle_tree([*map(leaf_of, group)], fanout) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]
