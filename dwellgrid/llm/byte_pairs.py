"""Byte-level BPE over whole documents: token ids with character offsets, and back to bytes.

The ``tokenizers`` library does the merging.  It works on text, so every byte is
shown to it as a printable character; :func:`byte_characters` is that table, and
decoding reads it backwards.  Ranks as ``tiktoken`` files hold them become a model
of the library by :func:`model_from_ranks`.

A token never reaches from a character other than white space into the white space after it.
Texts are cut there, and each distinct part is encoded once and remembered.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# Unicode's white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Splits text before merging: contractions, letters, digits and other signs with one space before, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def byte_characters() -> tuple[str, ...]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    prints = [33 <= b <= 126 or 161 <= b <= 255 and b != 173 for b in range(256)]
    return tuple(chr(b) if prints[b] else chr(256 + b - sum(prints[:b])) for b in range(256))


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that ``token`` is made of when only lower ranks have been merged."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        rank, k = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def model_from_ranks(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> str:
    """The library's JSON model for a rank file: a line per token with its bytes in base64 and its rank, which is its id."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    shown = byte_characters()

    def name(token: bytes) -> str:
        return "".join(shown[b] for b in token)

    merges = [_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    # A part of the text that is a token itself needs no merging, even if merges would not lead to it.
    model = models.BPE(vocab={name(t): r for t, r in ranks.items()},
                       merges=[(name(m[0]), name(m[1])) for m in merges if m], ignore_merges=True)
    library = Tokenizer(model)
    library.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return library.to_str()


def token_bytes(model: str) -> list[bytes]:
    """The bytes of each token id of a byte-level model; ids without a token have none."""
    vocabulary = json.loads(model)["model"]["vocab"]
    byte = {c: b for b, c in enumerate(byte_characters())}
    out = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for name, number in vocabulary.items():
        out[number] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    return out


class ByteLevelCoder:
    """Encodes and decodes with one model; special tokens' strings in texts are ordinary text."""

    def __init__(self, model: str, remember: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(model)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        self.raw = token_bytes(model)
        self.sizes = np.array([len(r) for r in self.raw], np.int64)
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: set[str]) -> None:
        """Encode the parts that are new, many at a time."""
        new = [p for p in parts if p not in self.known]
        for first in range(0, len(new), 10_000):
            some = new[first:first + 10_000]
            codes = [c.ids for c in self.library.encode_batch_fast(some, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(codes), np.int32).tobytes()
            ends = [4 * n for n in accumulate(map(len, codes))]
            self.known.update((part, ids[a:b]) for part, a, b in zip(some, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > self.remember:
            self.known.clear()
        cut = [_PARTS.findall(t) for t in texts]
        parts = set().union(*cut)
        self._learn(parts)
        codes = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in cut]
        for long in (p for p in parts if len(p) > 64):
            del self.known[long]
        return codes

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the place of the first character that it holds a part of."""
        character = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32) - np.int32(1)
        return character[np.cumsum(self.sizes[ids]) - self.sizes[ids]]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.raw.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _coder(model: str) -> ByteLevelCoder:
    """One coder for each Python worker, so that what it remembers serves later tasks."""
    return ByteLevelCoder(model)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """All columns of ``docs`` with ``token_ids`` and ``token_starts``.

    ``token_starts`` holds for each token the index of the first character that
    it holds a part of; a character cut into several tokens appears once for each.
    Null texts count as empty and have no tokens.  Rows are neither merged nor
    dropped, and columns of ``docs`` with the names of the new ones are replaced.
    """
    own = ["token_ids", "token_starts"]
    kept = docs.select([c for c in docs.columns if c.lower() not in own])
    at, names = [c.lower() for c in kept.columns].index("text"), [*kept.columns, *own]
    schema = StructType([*kept.schema, *(StructField(c, ArrayType(IntegerType())) for c in own)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column(at).to_pylist()]
                ids = coder.encode(texts)
                starts = [coder.starts(*x) for x in zip(texts, ids)]
                ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (ids, starts)]
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], names)

    return kept.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``token_ids`` (null: null).

    Any slice of a document's ids can be decoded.  Where it starts or ends inside
    a character, the bytes do too; :func:`whole_characters` makes text of them.
    """

    @F.pandas_udf("binary")
    def decoded(ids):
        coder = _coder(model)
        return ids.map(lambda x: None if x is None else coder.decode(x))

    return encoded.withColumn("decoded", decoded("token_ids"))


def whole_characters(raw: bytes) -> str:
    """Text of decoded bytes without the parts of characters that were split off at its ends."""
    start = next((k for k in range(min(3, len(raw))) if raw[k] & 0xC0 != 0x80), min(3, len(raw)))
    text = raw[start:]
    for back in range(1, min(4, len(text) + 1)):
        lead = text[-back]
        if lead & 0xC0 != 0x80:
            size = 4 if lead >= 0xF0 else 3 if lead >= 0xE0 else 2 if lead >= 0xC0 else 1
            return text[:-back if size > back else None].decode("utf-8", "replace")
    return text.decode("utf-8", "replace")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document its number of tokens and hashes of its ids (little-endian, four bytes each) and decoded bytes."""

    @F.pandas_udf("binary")
    def packed(ids):
        return ids.map(lambda x: x.astype("<u4").tobytes())

    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(packed("token_ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
