import pickle

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from contactloom.llm.hashing import HashIndex, factorize_keys, stable_argsort

# Keys near the uint64 maximum differ only in the bits that the sort replaces with their index.
KEYS = st.lists(
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)
# These keys have identical low bits, so they collide in the same hash index bucket.
COLLIDING_KEYS = st.lists(st.integers(0, 15).map(lambda high_bits: high_bits << 60))


@settings(max_examples=300, deadline=None, database=None)
@given(KEYS)
def test_argsort_and_factorize_match_python_reference(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    unique_keys, codes = factorize_keys(keys)
    assert (
        unique_keys.tolist() == sorted(set(values))
        and unique_keys[codes].tolist() == values
    )


@settings(max_examples=300, deadline=None, database=None)
@given(KEYS | COLLIDING_KEYS, KEYS | COLLIDING_KEYS)
def test_hash_index_finds_only_indexed_keys_after_pickle_round_trip(
    indexed_keys, probe_keys
):
    positions = {
        key: position for position, key in enumerate(dict.fromkeys(indexed_keys))
    }
    index = pickle.loads(pickle.dumps(HashIndex(np.array(list(positions), np.uint64))))
    assert index.find(np.array(indexed_keys + probe_keys, np.uint64)).tolist() == [
        positions.get(key, -1) for key in indexed_keys + probe_keys
    ]
