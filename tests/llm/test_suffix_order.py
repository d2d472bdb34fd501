"""Suffix order of a collection against sorting its suffixes."""

from __future__ import annotations

import numpy as np
import pytest

from offerlens.llm.suffix_order import later_repeats, sorted_suffixes


def collection(seed: int, symbols: int, texts: int, longest: int):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, longest + 1, texts)
    return rng.integers(256 - symbols, 256, lengths.sum()).astype(np.uint8), lengths


@pytest.mark.parametrize("symbols, texts, longest", [(1, 9, 12), (2, 300, 20), (256, 500, 40), (3, 1, 400)])
def test_order_equals_sorted_suffixes(symbols, texts, longest):
    text, lengths = collection(symbols, symbols, texts, longest)
    ends = np.repeat(np.cumsum(lengths), lengths)
    plain = sorted(range(len(text)), key=lambda i: (text[i:ends[i]].tobytes(), i))
    assert sorted_suffixes(text, lengths).tolist() == plain


@pytest.mark.parametrize("symbols, size", [(1, 5), (2, 6), (4, 3), (2, 50)])
def test_later_repeats_equal_a_plain_search(symbols, size):
    text, lengths = collection(size, symbols, 80, 25)
    ends, seen, expected = np.repeat(np.cumsum(lengths), lengths), set(), []
    for i in range(len(text)):
        string = text[i:i + size].tobytes()
        if i + size <= ends[i]:
            expected += [i] if string in seen else []
            seen.add(string)
    assert later_repeats(text, lengths, size).tolist() == expected
