"""Byte-level tokens against the library that the rank files are made for, on made-up texts."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from dwellgrid.llm import byte_pairs, jobs

ALPHABET = ["a", "b", "the", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\u0085", "é", "é", "中文", "😀", "1", "'s", "'", "!",
            "<|endoftext|>", "▁", "\0", "aaa", "ing", "नि"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_offsets_and_bytes(spark, ranks, library):
    rng = random.Random(2)
    texts = [None, "", " ", "x" * 5000, "word " * 4000] + ["".join(rng.choices(ALPHABET, k=rng.randrange(30))) for _ in range(2000)]
    rows = [(k // 2, t, "old") for k, t in enumerate(texts)]  # every id twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    model = byte_pairs.model_from_ranks(ranks)
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, model), model).collect()
    assert len(found) == len(texts)
    expected = {t or "": library.encode_ordinary(t or "") for t in texts}
    for row in found:
        text = row.text or ""
        assert row.token_ids == expected[text]
        assert bytes(row.decoded) == text.encode()
        assert len(row.token_starts) == len(row.token_ids)
        if text:
            _, starts = library.decode_with_offsets(row.token_ids)
            assert row.token_starts == starts


def test_slices_of_tokens_lose_only_split_characters():
    raw = "é😀中z".encode()
    for a in range(len(raw)):
        for b in range(a, len(raw) + 1):
            whole = raw[a:b].decode("utf-8", "ignore")
            assert byte_pairs.whole_characters(raw[a:b]) == whole


def test_digests_and_empty_table(spark, ranks, library, tmp_path):
    docs = spark.createDataFrame([(1, "It's 5 o'clock"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "one" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    first, second = sorted(jobs.document_byte_tokens(spark, str(tmp_path / "one")).collect())
    ids = library.encode_ordinary("It's 5 o'clock")
    packed = b"".join(i.to_bytes(4, "little") for i in ids)
    assert tuple(first) == (1, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(b"It's 5 o'clock").hexdigest())
    assert tuple(second) == (2, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
    assert jobs.document_byte_tokens(spark, str(tmp_path / "none")).count() == 0
