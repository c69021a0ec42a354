"""A reused Python worker must not leak memory across tasks or retain their peak allocation."""

import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import psutil
import pyarrow as pa

from recprep.llm import batches, queries
from recprep.llm.tokens import load_tokenizer, read_tokenizer, make_text_encoder
from tests.llm.corpus import random_text


def run_in_subprocess(func):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(func).result()


def resident_mb() -> float:
    return psutil.Process().memory_info().rss / 2**20


def measure_tokenizer_rss_growth() -> float:
    definition = read_tokenizer(queries.PACKING_TOKENIZER)
    texts = pa.array([random_text(random.Random(1), 20_000)])
    rss_samples = []
    for _ in range(13):
        make_text_encoder(load_tokenizer(definition))(texts)
        pa.default_memory_pool().release_unused()
        rss_samples.append(resident_mb())
    return rss_samples[-1] - rss_samples[2]


def measure_large_task_rss_growth() -> float:
    def process_batches(input_batches):
        for batch in input_batches:
            allocations = [pa.repeat(1, 1 << 18) for _ in range(100)]
            yield batch.slice(0, len(allocations))

    input_batches = [pa.record_batch({"n": pa.repeat(1, 2)})]
    baseline_rss = resident_mb()
    assert (
        list(batches.with_memory_release(process_batches)(input_batches))
        == input_batches
    )
    return resident_mb() - baseline_rss


def test_tokenizer_does_not_leak_worker_memory():
    assert run_in_subprocess(measure_tokenizer_rss_growth) < 10


def test_completed_task_releases_memory():
    assert run_in_subprocess(measure_large_task_rss_growth) < 50
