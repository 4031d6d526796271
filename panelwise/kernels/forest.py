"""Find the connected components of an edge list by hooking and pointer jumping (Shiloach and Vishkin, 1982)."""

import numpy as np
import pyarrow as pa


def label_nodes(edges: pa.Table) -> pa.Table:
    """Return one row per ``node``, with the representative node of its connected component as ``label``."""
    endpoints = pa.concat_arrays([*edges["node"].chunks, *edges["other"].chunks])
    fields = pa.table({"end": endpoints}).flatten().columns
    codes = np.column_stack(
        [field.combine_chunks().dictionary_encode("encode").indices for field in fields]
    )
    _, first_indices, node_ids = np.unique(
        codes, axis=0, return_index=True, return_inverse=True
    )
    src, dst = node_ids.reshape(2, -1)

    root = np.arange(len(first_indices))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {
            "node": endpoints.take(first_indices),
            "label": endpoints.take(first_indices[root]),
        }
    )
