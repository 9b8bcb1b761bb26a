"""Token counts of whole texts, however long, by overlapping chunks that resynchronise.

The tokenizer (a ``tokenizers`` JSON file) cuts text into pre-tokens from left to
right and never looks back, so two encodings that both start a pre-token at the
same place agree from there on.  A long text is encoded in overlapping chunks;
each chunk hands over to the next at such a common boundary, away from the ends
of both.  Where an overlap has none, it is widened over the whole next chunk.

Some tokenizers drop white space, which then always ends a pre-token.  For these,
texts of one chunk are cut at ASCII white space, and each run is encoded once and
remembered.  Others encode such texts whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.hashing import byte_slices

_COUNTERS: dict[tuple, "TokenCounter"] = {}


class TokenCounter:
    """Counts tokens without begin, end or added special tokens.

    ``chunk`` and ``overlap`` are in characters.  ``guard`` characters at the
    ends of a chunk are never a hand-over; it must exceed the length of every
    special string, such as an end-of-text mark, that a chunk could cut.
    """

    def __init__(self, model: str, chunk: int = 65536, overlap: int = 1024, guard: int = 64, remember: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        if not 2 * guard < overlap < chunk:
            raise ValueError("need 2 * guard < overlap < chunk")
        # Without special tokens a post-processor adds nothing; it only takes white space out of offsets.
        self.library = Tokenizer.from_str(json.dumps(json.loads(model) | {"post_processor": None}))
        self.library.no_truncation()
        self.library.no_padding()
        self.chunk, self.overlap, self.guard, self.remember = chunk, overlap, guard, remember
        self.known: dict[bytes, int] = {}
        self.drops_space = self._drops_space()

    def _drops_space(self) -> bool:
        """Whether ASCII white space only separates: no token holds it or depends on it."""
        def ids(text: str) -> list[int]:
            return self.library.encode(text, add_special_tokens=False).ids

        added = self.library.get_added_tokens_decoder().values()
        return (not any(c.isspace() for token in added for c in token.content)
                and all(ids(f"{s}a{s}{s}b.{s}") == ids("a") + ids("b.") for s in " \t\n\r\v\f"))

    def _chunk(self, text: str, start: int, end: int) -> tuple[int, int, dict[int, int], int]:
        """Encode text[start:end]; its pre-token starts with the number of tokens before each."""
        code = self.library.encode(text[start:end], add_special_tokens=False)
        words, offsets = code.word_ids, code.offsets
        starts = {start + offsets[k][0]: k for k in range(len(words) - 1, -1, -1)
                  if k == 0 or words[k] is None or words[k] != words[k - 1]}
        return start, end, starts, len(words)

    def long(self, text: str) -> int:
        """Tokens of a text of any length, by chunks."""
        spans = [(k, min(len(text), k + self.chunk + self.overlap)) for k in range(0, max(1, len(text)), self.chunk)]
        total, before, now = 0, 0, self._chunk(text, *spans[0])
        for start, end in spans[1:]:
            if now[1] == len(text):
                break
            after = self._chunk(text, start, end)
            # A character below 128 never joins with the one before it, whatever the normaliser composes.
            common = next((p for p in sorted(now[2].keys() & after[2].keys())
                           if start + self.guard <= p <= now[1] - self.guard and ord(text[p]) < 128), None)
            if common is None:
                kept = next((p for p, k in now[2].items() if k == before), now[0])
                now = self._chunk(text, now[0], end)
                before = now[2].get(kept, 0)
            else:
                total += now[2][common] - before
                now, before = after, after[2][common]
        return total + now[3] - before

    def batch(self, texts: list[bytes]) -> list[int]:
        """Tokens of each UTF-8 text; hold at most a few megabytes at a time."""
        if len(self.known) > self.remember or not self.drops_space:
            self.known.clear()
        runs = [None if len(t) > self.chunk else t.split() if self.drops_space else [t] for t in texts]
        new = [r for r in set().union(*(r for r in runs if r)) if r not in self.known]
        for k in range(0, len(new), 20_000):
            part = new[k:k + 20_000]
            codes = self.library.encode_batch_fast([r.decode() for r in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, codes)))
        known = self.known.__getitem__
        return [self.long(t.decode()) if r is None else sum(map(known, r)) for t, r in zip(texts, runs)]


def _counter(model: str, settings: tuple) -> TokenCounter:
    """One counter for each Python worker, so that what it remembers serves later tasks."""
    key = (hash(model), settings)
    if key not in _COUNTERS:
        _COUNTERS[key] = TokenCounter(model, **dict(settings))
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, model: str, limit: int = 2048, **settings: int) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    ``model`` is the content of the tokenizer's JSON file; ``settings`` go to
    :class:`TokenCounter`.  A null text counts as empty.  Rows keep their id,
    null or repeated; other columns are ignored.
    """
    options = tuple(sorted(settings.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, options)
        for batch in batches:
            counts = []
            for data, offsets in byte_slices(batch.column(1)):
                raw = data.tobytes()
                cuts = offsets.tolist()
                counts += counter.batch([raw[a:b] for a, b in zip(cuts, cuts[1:])])
            sizes = pa.array(np.array([0 if x is None else x for x in batch.column(2).to_pylist()], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text", F.octet_length("text").cast("long").alias("n_bytes")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
