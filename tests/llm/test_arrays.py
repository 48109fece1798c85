"""Test the shared array utilities against pure-Python equivalents."""

import numpy as np
import pytest

from casetrack.llm.arrays import HashIndex, dense_ranks, factorize, sort_with_order


@pytest.mark.parametrize("count", [0, 1, 50_000])
@pytest.mark.parametrize("shared_bits", [0, 40])
def test_hash_index_finds_exactly_the_indexed_keys_despite_collisions(
    count, shared_bits
):
    hashes = (
        np.random.default_rng(count).integers(-(2**63), 2**63, 2 * count + 2)
        << shared_bits
    )
    keys = np.unique(hashes[:count])
    probes = np.append(hashes, [0, -(2**63), 2**63 - 1])
    index = {value: i for i, value in enumerate(keys.tolist())}
    expected = [
        (i, index[value]) for i, value in enumerate(probes.tolist()) if value in index
    ]
    assert list(zip(*HashIndex(keys).find(probes))) == expected


@pytest.mark.parametrize(
    ("count", "largest"), [(0, 1), (1, 1), (1024, 9), (1000, 2**63)]
)
def test_dense_ranks_and_factorize_round_trip(count, largest):
    values = np.random.default_rng(count).integers(0, largest, count)
    (sorted_uniques, ranks), (uniques, codes) = dense_ranks(values), factorize(values)
    assert sorted_uniques.tolist() == sorted(uniques) == sorted(set(values))
    assert sorted_uniques[ranks].tolist() == uniques[codes].tolist() == values.tolist()


def test_sort_with_order_is_stable():
    sorted_values, order = sort_with_order(np.array([5, 0, 5, 2**59, 0]))
    assert (sorted_values.tolist(), order.tolist()) == (
        [0, 0, 5, 5, 2**59],
        [1, 4, 0, 2, 3],
    )
