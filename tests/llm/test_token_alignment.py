"""Aligned tokens of two tokenizers against a plain comparison of byte ranges, on made-up texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dwellgrid.llm import jobs, token_alignment
from dwellgrid.llm.byte_pairs import token_bytes

ALPHABET = ["a", "b", "the ", " ", "  ", "\n", "\t", " ", "　", "é", "中文", "😀", "12", "'s", "!", "<|endoftext|>", "</s>",
            "Straße ", "ing", "unbelievable", " strawberries", " antidisestablishment"]


def plain_alignments(texts):
    """(a ids, b ids, groups, links) of each text; links are pairs of ids whose byte ranges overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        a_raw = token_bytes(f.read())
    a_model, b_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(f"{folder}/piece_bpe_32k.model")
    a_model.encode_special_tokens = True
    b_raw = token_alignment.piece_bytes(b_model)
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        raws = [a_raw[k] for k in a], [b_raw[k] for k in b]
        if any(b"".join(r) != (" " + text).encode() for r in raws):
            yield [], [], "", []
            continue
        a_ends, b_ends = ([*accumulate(map(len, r))] for r in raws)
        groups, start = [], (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            stop = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, stop)))
            start = stop
        links = [(x, y) for x, e, r in zip(a, a_ends, raws[0]) for y, f, q in zip(b, b_ends, raws[1])
                 if max(e - len(r), f - len(q)) < min(e, f)]
        yield a, b, ";".join(groups), links


def expected_rows(rows):
    plain = list(plain_alignments([t or "" for _, t in rows]))
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(i, len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for (i, _), (a, b, groups, links) in zip(rows, plain)]


def made_rows():
    rng = random.Random(4)
    texts = [None, "", " ", "   ", "a ", "has the mark ▁ here", "x" * 300, "y" * 70 + " z"]
    texts += ["".join(rng.choices(ALPHABET, k=rng.randrange(25))) for _ in range(400)]
    return [(k // 2 if k > 3 else None, t) for k, t in enumerate(texts)]


def test_digests_equal_plain_comparison(spark, tmp_path):
    rows = made_rows()
    spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = jobs.document_token_alignments(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_rows(rows), key=str)


def test_rare_links_find_their_counts_in_a_join(spark):
    rows = made_rows()
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        models = f.read(), g.read()
    aligned = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string"), *models)
    links = token_alignment.count_links(aligned, *models)
    for frequent in (1, 20):  # no pair, and at most 19 pairs, go to every task
        found = token_alignment.score_documents(aligned, links, *models, frequent=frequent).drop("row").collect()
        assert sorted(map(tuple, found), key=str) == sorted(
            [(i, n_links, n_best, total) for i, _, _, _, n_links, n_best, total, _ in expected_rows(rows)], key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.document_token_alignments(spark, str(tmp_path)).count() == 0
