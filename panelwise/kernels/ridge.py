"""Solve the ridge regression normal equations for one target."""

import numpy as np
import pyarrow as pa

# Reserved slots for the label and the intercept, which sort before all feature slots.
LABEL, INTERCEPT = -2, -1

_L2_PENALTY = 2.0


def solve_ridge(moments: pa.Table) -> pa.Table:
    """Return each slot's ``coefficient``, given the sum of products (``moment``) per ``slot`` and ``other_slot``."""
    slots, indices = np.unique(
        [moments["slot"].to_numpy(), moments["other_slot"].to_numpy()],
        return_inverse=True,
    )
    row_idx, col_idx = indices.reshape(2, -1)
    gram_matrix = np.zeros((len(slots), len(slots)))
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = moments[
        "moment"
    ].to_numpy()
    gram_matrix[np.diag_indices_from(gram_matrix)] += _L2_PENALTY * (slots > INTERCEPT)
    coefficients = np.linalg.solve(gram_matrix[1:, 1:], gram_matrix[0, 1:])
    test_names = pa.repeat(moments["test_name"][0], len(coefficients))
    return pa.table(
        {"test_name": test_names, "slot": slots[1:], "coefficient": coefficients}
    )
