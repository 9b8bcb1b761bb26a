"""Jobs over the tables of one data folder; each is ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.llm import byte_pairs, decontamination, languages, lexical_search
from dwellgrid.llm import near_duplicates as near
from dwellgrid.llm import personal_data, piece_transducer, repeated_text, sliced_topk, token_alignment, token_counts
from dwellgrid.llm.tables import documents
from dwellgrid.llm.url_rules import UrlRule, host_and_path, judge_urls

URL_RULES = [
    UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 percent or more."""
    return near.near_duplicates(documents(spark, data_dir), near.NearDuplicateRule(shingle_words=3, percent=85))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    with open(_tokenizer("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        coded = piece_transducer.encode_documents(documents(spark, data_dir).select("doc_id", "text"), f.read())
    return coded.drop("text")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    with open(_tokenizer("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        return token_counts.count_tokens(documents(spark, data_dir), f.read())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return sliced_topk.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl may keep each page, by the longest rule that fits its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each page from its text, its declaration and its host."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = languages.train(documents(spark, data_dir))
    host, _ = host_and_path(F.col("url"))
    html = F.col("html")
    found = languages.identify_languages(pages, model, languages.page_text(html), languages.declared_language(html), host)
    return found.select("page_id", host.alias("host"), "language", "language_probability", "text_language")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a hash of the base kinds, and all spans."""
    return personal_data.span_digest(personal_data.find_personal_data(documents(spark, data_dir).select("doc_id", "text")))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of 200-byte strings that occur elsewhere too."""
    return repeated_text.remove_repeats(documents(spark, data_dir))


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, and what they decode to, as hashes."""
    with open(_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir), "rb") as f:
        model = byte_pairs.model_from_ranks(f.read())
    coded = byte_pairs.encode_documents(documents(spark, data_dir).select("doc_id", "text"), model)
    return byte_pairs.token_digests(byte_pairs.decode_documents(coded, model))


def document_token_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual the links between their tokens are."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f, \
            open(_tokenizer("piece_bpe_32k.model", tokenizer_dir), "rb") as g:
        models = f.read(), g.read()
    aligned = token_alignment.align_documents(documents(spark, data_dir), *models)
    scores = token_alignment.score_documents(aligned, token_alignment.count_links(aligned, *models), *models)
    groups = token_alignment.written_groups(aligned, *models).select(
        "row", "n_a", "n_b", "n_groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return scores.join(groups, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
