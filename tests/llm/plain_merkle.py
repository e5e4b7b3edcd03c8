"""Pure-Python reference implementation of the Merkle manifest, over (doc_id, source, lang, n_chars, text) rows."""

import hashlib


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_tree(nodes, arity):
    """Return the Merkle root and each node's inclusion proof: the left and right sibling digests at every level."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append((nodes[start:index], nodes[index + 1 : start + arity]))
        nodes = [
            sha256(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def build_manifest_entries(rows, arity=2):
    """Return the ID, leaf hash, language subroot, root and inclusion proof for each row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [build_tree([hash_leaf(row) for row in group], arity) for group in groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def audit_copy(rows, copied_rows):
    """Verify copied rows against the manifest of ``rows`` and yield the results. Assumes one copied row per ID."""
    copied_by_id = {row[0]: row for row in copied_rows}
    for doc_id, leaf, subroot, root, proof in build_manifest_entries(rows):
        node = hash_leaf(copied_by_id[doc_id])
        for left, right in proof:
            node = sha256([*left, node, *right])
        siblings = (digest for left, right in proof for digest in left + right)
        yield doc_id, leaf, subroot, root, sha256(siblings), node, node == root
