"""Memory of hashing texts; many workers hash at the same time."""

import tracemalloc

import pyarrow as pa

from dwellgrid.llm import hashing


def test_working_memory_stays_small():
    # Made-up texts, 8 MB in all.
    texts = pa.array([" ".join(str(k * 1000 + i) for i in range(500)) for k in range(2500)])
    hashing._usual_powers.cache_clear()
    tracemalloc.start()
    sets = sum(len(s) for s in hashing.shingle_sets(texts, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sets == 2500 * 498
    assert peak < 60e6
