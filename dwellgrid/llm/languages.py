"""Language of texts by Bayesian fusion of several kinds of evidence.

* The text: likelihood of its byte trigrams under a model of each language, and
  under even chance, which stands for "none of them".
* The declared language, such as the ``lang`` attribute of a page, trusted to a
  stated degree.
* The host: how often texts of each language were seen there.  These counts come
  from one grouped aggregation and are smoothed level by level, from all texts
  over the address suffix to the host, so a rare host leans on its suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.hashing import byte_slices
from dwellgrid.llm.tables import saved

BUCKETS = 1 << 16
# Letters in lower case, white space as one space; 0 for digits and signs, which tell no language.
_LOWER = np.zeros(256, dtype=np.uint32)
_LOWER[97:123] = _LOWER[65:91] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)
_LOWER[[9, 10, 11, 12, 13, 32]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram bucket per language; the last column is even chance."""

    languages: tuple[str, ...]
    log: np.ndarray


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram at each byte, ``BUCKETS`` where a text ends first or a byte is no letter or space."""
    low = _LOWER[data]
    code = np.full(len(data), BUCKETS, dtype=np.uint32)
    if len(data) > 2:
        packed = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
        known = low != 0
        code[:-2] = np.where(known[:-2] & known[1:-1] & known[2:], (packed * np.uint32(0x9E3779B1)) >> np.uint32(16), BUCKETS)
    ends = offsets[1:][np.diff(offsets) > 0]
    code[ends - 1] = BUCKETS
    code[np.maximum(ends - 2, 0)] = BUCKETS
    return code


def train(labelled: DataFrame, sample: int = 1000, smoothing: float = 0.5) -> LanguageModel:
    """Learn the trigram frequencies of every label (columns doc_id, text, lang).

    Each label learns from about ``sample`` of its texts, or from all if it has
    fewer.  The sample is the same in every run: the texts whose hashes are
    smallest.  Null and blank labels and texts without three letters in a row
    teach nothing; without any other the model has no languages.
    """
    usable = (labelled.where(r"lang rlike '\\S' and text is not null")
              .select("lang", "text", F.xxhash64("doc_id", "text").alias("h")))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"), F.min("h").alias("low"))
    # Hashes are spread evenly over 2**64 values from -2**63 on.
    part = F.least(F.lit(sample) / F.col("n"), F.lit(1.0))
    sizes = saved(sizes.select("lang", F.greatest("low", ((part - 0.5) * 2.0**64).cast("long")).alias("last")), "language-sample")
    # One row per label, as in the model.
    texts = usable.join(F.broadcast(sizes), "lang").where("h <= last").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in sorted(set(lang)):
                own = batch.column(1).filter(pa.array(lang == name))
                counts = sum(np.bincount(trigrams(*part), minlength=BUCKETS + 1)[:BUCKETS] for part in byte_slices(own))
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "gram", "n"])

    # At most one row per language and bucket comes to the driver.
    counts = texts.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts.lang.unique()))
    log = np.zeros((BUCKETS + 1, len(languages) + 1), dtype=np.float32)
    for k, name in enumerate(languages):
        own = counts[counts.lang == name]
        # Smoothing never outweighs what was seen, so a label with few texts is less likely than even chance elsewhere.
        table = np.full(BUCKETS, min(smoothing, own.n.sum() / BUCKETS))
        table[own.gram.to_numpy(dtype=np.int64)] += own.n.to_numpy(dtype=np.float64)
        log[:BUCKETS, k] = np.log(table / table.sum())
    log[:BUCKETS, -1] = -math.log(BUCKETS)
    return LanguageModel(languages, log)


def text_evidence(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each text per language and for none, tempered by the root of its length.

    Neighbouring trigrams are not independent, so the plain sum would drown all
    other evidence.  Texts without three letters in a row have no evidence.
    """
    out = []
    for data, offsets in byte_slices(texts):
        codes = trigrams(data, offsets)
        scores = np.zeros((len(offsets) - 1, model.log.shape[1]))
        some = np.flatnonzero(np.diff(offsets) > 0)
        if len(some):
            number = np.add.reduceat((codes < BUCKETS).astype(np.int64), offsets[some])
            for k in range(model.log.shape[1]):
                total = np.add.reduceat(model.log[:, k][codes], offsets[some], dtype=np.float64)
                scores[some, k] = total / np.sqrt(np.maximum(number, 1))
        out.append(scores)
    return np.concatenate(out) if out else np.zeros((0, model.log.shape[1]))


def suffix_of(host: Column) -> Column:
    """Last label of a host, such as ``com``; the host itself without a dot."""
    return F.substring_index(host, ".", -1)


def _best(scores: Column) -> Column:
    """Place (from 1) of the highest score, the first of equals."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def identify_languages(docs: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column,
                       trust: float = 0.9, weight: float = 20.0) -> DataFrame:
    """All columns of ``docs`` with language, language_probability and text_language.

    ``declared`` and ``host`` may be null, which is no evidence.  ``language`` is
    null for a null or blank text and where no language is the most probable.  A
    text unlike all of the model's languages has its declared language if the
    model does not know that one.  A model without languages gives nulls.
    ``trust`` is the chance that a declaration is true, and
    ``weight`` the number of texts that each smoothing level counts for.  Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    own = {"language", "language_probability", "text_language"}
    n = len(model.languages)
    if n == 0:
        return docs.select([c for c in docs.columns if c.lower() not in own]).withColumns({
            "language": F.lit(None).cast("string"), "language_probability": F.lit(None).cast("double"),
            "text_language": F.lit(None).cast("string")})
    names = F.array(*[F.lit(x) for x in model.languages], F.lit(None).cast("string"))

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        scores = text_evidence(texts, model)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1, dtype=np.int32) * (n + 1)), pa.array(scores.ravel()))

    base = (docs.select([c for c in docs.columns if c.lower() not in own])
            .withColumns({"_text": text, "_said": declared, "_host": F.coalesce(host, F.lit(""))})
            .withColumn("_blank", ~F.coalesce(F.col("_text").rlike(r"\S"), F.lit(False)))
            .withColumn("_scores", evidence("_text")).drop("_text"))
    blank = F.col("_blank")

    seen = base.where(~blank).select("_host", _best(F.col("_scores")).alias("best"))
    counts = saved(seen.groupBy("_host").agg(*[F.count_if(F.col("best") == k + 1).alias(f"n{k}") for k in range(n)]), "host-languages")
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(n)]

    def smoothed(own_counts: list[Column], above: list[Column]) -> list[Column]:
        total = sum(own_counts[1:], own_counts[0]) + F.lit(weight)
        return [(c + F.lit(weight) * a) / total for c, a in zip(own_counts, above)]

    every = counts.agg(*sums).first()
    whole = sum(every[k] or 0 for k in range(n)) + n
    overall = [F.lit(((every[k] or 0) + 1) / whole) for k in range(n)]
    suffixes = counts.groupBy(suffix_of(F.col("_host")).alias("_suffix")).agg(*sums)
    suffixes = suffixes.select("_suffix", *[c.alias(f"s{k}") for k, c in enumerate(smoothed([F.col(f"n{k}") for k in range(n)], overall))])
    priors = counts.withColumn("_suffix", suffix_of(F.col("_host"))).join(suffixes, "_suffix")
    priors = saved(priors.select("_host", F.array(*smoothed([F.col(f"n{k}") for k in range(n)], [F.col(f"s{k}") for k in range(n)]))
                                 .alias("_prior")), "host-priors")

    other = (1 - trust) / max(1, n - 1)
    unknown = F.col("_said").rlike(r"\S") & ~F.col("_said").isin(*model.languages)

    def posterior(k: int) -> Column:
        """Score of a language, of none (``n``), and of a declared one that the model does not know (``n + 1``)."""
        score = F.get("_scores", F.lit(min(k, n)))
        if k > n:
            return F.when(unknown, score + math.log(0.01) + F.log(F.lit(trust))).otherwise(float("-inf"))
        if k == n:
            return score + math.log(0.01) + F.when(unknown, F.log(F.lit(1 - trust))).otherwise(0.0)
        said = (F.when(F.col("_said").isin(*model.languages), F.when(F.col("_said") == model.languages[k], trust).otherwise(other))
                .when(unknown, 1 - trust))
        return score + F.log(F.coalesce(said, F.lit(1.0))) + F.log(F.coalesce(F.get("_prior", F.lit(k)), overall[k]))

    joined = base.join(priors, "_host", "left").withColumn("_post", F.array(*[posterior(k) for k in range(n + 2)]))
    top = F.array_max("_post")
    share = 1 / F.aggregate("_post", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return (joined.withColumn("language", F.when(~blank, F.when(_best(F.col("_post")) == n + 2, F.col("_said"))
                                           .otherwise(F.get(names, _best(F.col("_post")) - 1))))
            .withColumn("language_probability", F.when(~blank, share))
            .withColumn("text_language", F.when(~blank, F.get(names, _best(F.col("_scores")) - 1)))
            .drop("_said", "_host", "_blank", "_scores", "_prior", "_post"))


def page_text(html: Column) -> Column:
    """Visible text of a page: without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """Primary language tag in the ``lang`` attribute of a page's root element, or null."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)
    return F.when(found != "", F.lower(found))
