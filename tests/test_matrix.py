"""Tests for scratch table usage in topic fitting and lossless array compression."""

import numpy as np
import pytest

from plotlex.functions import matrices
from plotlex.models import topics
from plotlex.sources import scratch
from tests.test_scaling import COUNTS_SCHEMA


def test_extra_topic_passes_create_no_extra_scratch_tables(
    frame, monkeypatch, tmp_path
):
    counts_df = frame([(f"w{n % 7}", n % 5, n + 1) for n in range(30)], COUNTS_SCHEMA)
    calls, original_temporary = [], scratch._temporary
    monkeypatch.setattr(
        scratch,
        "_temporary",
        lambda *args: calls.append(passes) or original_temporary(*args),
    )
    for passes in (1, 2):
        topics.learn_topics(counts_df, str(tmp_path), n_topics=2, passes=passes)
    assert calls.count(1) == calls.count(2)


@pytest.mark.parametrize("dtype", [float, np.int32, np.int64, bool])
@pytest.mark.parametrize("numbers", [[], [0] * 9, [0, 1 / 3, -7, 0, 1e-300, 2**31 - 1]])
def test_array_compression_is_lossless(numbers, dtype):
    numbers = np.array(numbers).astype(dtype)
    assert (
        matrices.decompress_array(matrices.compress_array(numbers), dtype).tolist()
        == numbers.tolist()
    )
