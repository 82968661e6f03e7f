import os
import weakref
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from castweave.llm import memory
from castweave.llm.batches import MemoizedFunction
from castweave.llm.queries import TOKENIZER_FILE
from castweave.llm.tokenising import Encoder

# Defined at module level because Arrow arrays must not outlive the pool that allocated them.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_encoder_is_freed_when_last_reference_is_dropped():
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    encoder.encode([b"a few words"])
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_memoized_call_peak_memory_is_close_to_cache_size():
    words = pa.array([f"word{i}" for i in range(200_000)])
    memoized_fn = MemoizedFunction(pc.binary_length)
    memoized_fn(words)
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        assert memoized_fn(
            pa.array(["word7", "new", "word199999", "new"])
        ).to_pylist() == [5, 3, 10, 3]
    finally:
        pa.set_memory_pool(original_pool)
        del memoized_fn
    assert COUNTING_POOL.max_memory() < 2 * words.nbytes


def test_memoized_function_computes_each_string_once_until_cache_reset():
    cache_misses = []
    memoized_fn = MemoizedFunction(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.ascii_upper(words),
        limit=4,
    )
    for letters in ("", "aba", "cb", "", "dac", "a"):
        assert memoized_fn(pa.array(list(letters), pa.string())).to_pylist() == list(
            letters.upper()
        )
    assert cache_misses == list("abcda")


def test_memory_is_released_after_a_task_and_after_a_large_group(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))
    for batch in memory.release_memory_after_task(iter)(["first", "last"]):
        events.append(batch)
    for row_count in (1, 100_000):
        events.append(
            memory.release_memory_after_group(len)(pa.table({"id": range(row_count)}))
        )
    assert events == ["first", "last", "released", 1, "released", 100_000]
