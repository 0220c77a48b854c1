"""The per-batch top-k kernel against a full sort, with many exact ties."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsmith.operators.recommend import _top_positions

matrices = st.integers(min_value=1, max_value=6).flatmap(
    lambda rows: st.integers(min_value=1, max_value=12).flatmap(
        lambda cols: st.lists(
            st.lists(st.sampled_from([0.0, 0.5, 1.0, 2.0, 2.5]), min_size=cols, max_size=cols),
            min_size=rows,
            max_size=rows,
        )
    )
)


@settings(max_examples=300, deadline=None)
@given(scores=matrices, k=st.integers(min_value=1, max_value=14))
def test_top_positions_match_full_sort(scores, k):
    s = np.array(scores, dtype=np.float64)
    got = _top_positions(s, k)
    for row in range(s.shape[0]):
        expected = sorted(range(s.shape[1]), key=lambda j: (-s[row, j], j))[: min(k, s.shape[1])]
        assert list(got[row]) == expected
