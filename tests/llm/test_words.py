"""Distinct keys by sorting."""

import numpy as np

from meterlens.llm.words import distinct


def test_distinct_keys_are_sorted_and_complete():
    keys = np.array([5, 0, 2**64 - 1, 5, 0, 7], np.uint64)
    assert distinct(keys).tolist() == [0, 5, 7, 2**64 - 1]
    assert distinct(keys[:0]).tolist() == []
