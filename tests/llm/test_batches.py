"""What the operators share: slices of texts, and memory that goes back."""

import re
import sys

import pyarrow as pa
import pytest

from nestrel.llm.batches import release_memory, text_slices


def _held_bytes() -> int:
    with open("/proc/self/smaps_rollup") as file:
        return 1024 * int(re.search(r"\nAnonymous:\s+(\d+)", file.read())[1])


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_gaps_between_texts_go_back_to_the_system():
    texts = [f"{k}" * 600 for k in range(10_000, 50_000)]
    kept = texts[::100]
    del texts
    before = _held_bytes()
    release_memory()
    assert before - _held_bytes() > 60_000_000
    assert len(kept) == 400


def test_slices_of_a_given_size():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 100, None, "y" * 100, "z" * 5_000] * 10})
    parts = [texts for _, texts in text_slices([batch], size=4_000)]
    assert len(parts) > 5 and sum(parts, []) == [value or "" for value in batch.column("text").to_pylist()]
