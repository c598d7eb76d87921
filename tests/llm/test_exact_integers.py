from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidemill.llm.exact_integers import LARGEST, exact_products

INTEGERS = st.one_of(st.integers(-300, 300), st.integers(-(2**31), 2**31), st.integers(-LARGEST, LARGEST))


@given(st.integers(1, 5).flatmap(lambda n: st.tuples(*[st.lists(st.lists(INTEGERS, min_size=n, max_size=n), min_size=1, max_size=4)] * 2)))
def test_products_equal_those_of_python(pair):
    a, b = pair
    exact = [[max(-LARGEST, min(LARGEST, sum(x * y for x, y in zip(row, other)))) for other in b] for row in a]
    assert exact_products(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)).tolist() == exact
