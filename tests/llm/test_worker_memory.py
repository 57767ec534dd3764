"""Test that a worker caches only one large lookup table at a time."""

import weakref

from plotlex.llm.encoders import load_encoder
from plotlex.llm.minhash import permutations


def test_cached_table_is_evicted_when_another_is_loaded(word_vocabulary):
    table_ref = weakref.ref(permutations(8)[0])
    assert permutations(8)[0] is table_ref()
    assert load_encoder(word_vocabulary) is load_encoder(word_vocabulary)
    assert table_ref() is None
