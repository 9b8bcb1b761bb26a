"""Near-duplicate documents by MinHash bands with sequential Bayesian verification.

1. Each document becomes its set of distinct word shingles.  Documents with
   equal sets are one node from here on.
2. MinHash signatures are cut into bands.  The number of bands follows from the
   similarity and from the accepted chance of missing a pair at that similarity.
3. Nodes that share a band are candidates.  Each such bucket compares its members
   with one of them, the hub, so a bucket of n near copies costs n pairs.
4. A candidate pair compares its signatures batch by batch and is dropped as
   soon as the posterior chance of reaching the similarity falls below ``miss``.
   Survivors are decided on their full shingle sets.
5. Links are joined to components by label propagation with shortcuts.
6. Members of different components may still be linked.  In a band of few members these
   pairs are compared as well.  In the others, two members that are linked must
   share a shingle among the first few of each, when rare shingles that their hub
   lacks come first (see :func:`telling_shingles`).  Those that do form smaller
   buckets.  There up to eight members outside the commonest component are compared with
   all others; buckets with more such members are split again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellgrid.llm.hashing import mix, shingle_sets
from dwellgrid.llm.tables import Scratch, saved
from dwellgrid.session import small_broadcasts

FEW = 16  # members of a band that are compared with each other


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two documents are linked when 100 * |A n B| >= percent * |A u B|."""

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 4
    miss: float = 1e-6  # accepted chance of missing a pair that just reaches the similarity
    batch: int = 16  # signature values compared at a time

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.band_rows)))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """Minimum of each hash function over a non-empty shingle set."""
    rng = np.random.default_rng(11)
    factor = rng.integers(0, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, hashes, dtype=np.uint64)
    low = np.full(hashes, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[k:k + 4096, None] * factor + shift).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray, rule: NearDuplicateRule) -> np.ndarray:
    """One 64-bit key per document and band, different for each band."""
    rows = signatures.astype(np.uint64).reshape(len(signatures), rule.bands, rule.band_rows)
    key = np.broadcast_to(np.arange(rule.bands, dtype=np.uint64), rows.shape[:2])
    for k in range(rule.band_rows):
        key = mix(key + np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def telling_shingles(own: np.ndarray, hub: np.ndarray, smallest: int, joined: bool, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where to look for a shingle that a set shares with each linked set of another component.

    All sets have been compared with ``hub``; ``smallest`` is the least size among
    them, and ``joined`` tells whether this one is in the hub's component.  Linked
    sets of sizes n and m share at least p * (n + m) / (100 + p) shingles.  So in any
    order of shingles that holds for both, the first one they share is followed by
    nearly all others: it is among the first few of each.  Returned are the shingles
    that the hub lacks, which come first, in any common order; then the first ones of
    the others that count too; and how many count together.

    One of two sets in different components is not linked with the hub.  It shares
    less with the hub than with a partner as large as the hub, hence also something that
    the hub lacks.  So the other shingles count only for partners smaller than the hub.
    """
    partner = max(smallest, -(-percent * len(own) // 100))
    first = len(own) - -(-percent * (len(own) + partner) // (100 + percent)) + 1
    in_hub = np.isin(own, hub, assume_unique=True)
    lacking = own[~in_hub]
    more = 0 if joined and len(own) >= len(hub) else max(0, first - len(lacking))
    return lacking, own[in_hub][:more], first


def least_matches(rule: NearDuplicateRule) -> list[tuple[int, int]]:
    """After n compared values, the fewest matches with which a pair stays a candidate.

    With a uniform prior, the posterior of the similarity after m matches is
    Beta(m + 1, n - m + 1); a pair goes when its part above the threshold is
    smaller than ``miss``.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    above = grid >= rule.percent / 100
    out = []
    for n in [*range(rule.batch, rule.hashes, rule.batch), rule.hashes]:
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        out.append((n, int(np.argmax(weight[:, above].sum(axis=1) >= rule.miss * weight.sum(axis=1)))))
    return out


def _set_key(shingles: bytes) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if shingles else None


def _features(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per document the size of its set, a 128-bit key of the set, signature and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in shingle_sets(batch.column(1), rule.shingle_words):
                sizes.append(len(s))
                keys.append(_set_key(s.tobytes()))
                if len(s):
                    signatures.append(signature(s, rule.hashes))
            stacked = np.stack(signatures) if signatures else np.zeros((0, rule.hashes), dtype=np.uint32)
            some = np.array(sizes, dtype=np.int64) > 0
            bands = pa.array(band_keys(stacked, rule).ravel())
            ends = np.concatenate([[0], np.cumsum(some) * rule.bands]).astype(np.int32)
            raw = iter(stacked)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([next(raw).tobytes() if x else None for x in some], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), bands)],
                ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _plausible(pairs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pairs that the sequential test on their signatures keeps."""
    steps = least_matches(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint32)
                           .reshape(-1, rule.hashes) for k in (2, 3))
            alive, matches, seen = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
            for n, least in steps:
                matches[alive] += (left[alive, seen:n] == right[alive, seen:n]).sum(axis=1)
                alive, seen = alive[matches[alive] >= least], n
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])

    sides = (pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
             .join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b"))
    return sides.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def _with_sets(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, rule: NearDuplicateRule, tables: Scratch) -> DataFrame:
    """``pairs`` of nodes a and b with their shingle sets, sa and sb, made again from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(0), rule.shingle_words)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.binary()), pa.array(sets, pa.binary())],
                                             ["set_key", "shingles"])

    wanted = tables.save(nodes.select("node", "first_id", "set_key").join(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi"))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    sets = tables.save(texts.mapInArrow(run, "set_key binary, shingles binary").join(wanted, "set_key")
                       .select("node", "shingles").dropDuplicates(["node"]))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))


def _linked(pairs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= rule.percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], ["a", "b"])

    return pairs.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def components(links: DataFrame, tables: Scratch) -> DataFrame:
    """For every node in ``links`` (a, b) the smallest node it can reach, as (node, label)."""
    both = tables.save(links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                      F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x"))
                       .select("x.*").distinct())
    labels = tables.save(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        next_labels = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("label").alias("further"))
        labels = tables.save(next_labels.join(jump, "best").select(
            "node", F.least("best", "further").alias("label"), (F.least("best", "further") < F.col("label")).alias("moved")))
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")


def joined_labels(labels: DataFrame, links: DataFrame, tables: Scratch) -> DataFrame:
    """``labels`` (node, label) after more links between nodes; a label is the smallest node of its component."""
    ends = links
    for side in ("a", "b"):
        ends = ends.join(labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label")), side)
    groups = components(ends.where("a_label != b_label").select(F.col("a_label").alias("a"), F.col("b_label").alias("b")), tables)
    return labels.join(groups.select(F.col("node").alias("label"), F.col("label").alias("least")), "label", "left").select(
        "node", F.coalesce("least", "label").alias("label"))


def _shared_bands(nodes: DataFrame, tables: Scratch) -> DataFrame:
    """Members of each band that several nodes have, with the band's hub.

    The hub is the member that shares bands with the most others, the likely original of
    a group of copies.  It links the group with one pair for each copy.
    """
    bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    # Most bands have one member, so counting first and joining back would move them twice.
    shared = tables.save(bands.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1"))
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = (shared.select("band", "node").join(weights, "node").groupBy("band")
            .agg(F.max(F.struct("weight", "node")).alias("top")).select("band", F.col("top.node").alias("hub")))
    return tables.save(shared.drop("n").join(hubs, "band"))


def _families(bands: DataFrame) -> DataFrame:
    """Members of bands with their hub; bands with the same hub become one bucket."""
    return bands.where("node != hub").select(F.col("hub").alias("bucket"), "node", "n_shingles", "hub").distinct()


def _unsettled_bands(bands: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of bands where, besides the hub, several components remain, with their label and their number n."""
    others = bands.where("node != hub").join(labels, "node")
    several = (others.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
               .where("low != high").select("band", "n"))
    return others.join(several, "band")


def _pairs_across(bands: DataFrame) -> DataFrame:
    """All pairs of members of a band that lie in different components."""
    other = bands.select("band", F.col("node").alias("hub"), F.col("label").alias("hub_label"))
    return (bands.drop("hub").join(other, "band").where("node < hub and label != hub_label")
            .select(F.col("hub").alias("bucket"), "node", "n_shingles", "hub").distinct())


def _outsider_pairs(entries: DataFrame, hubs: int) -> DataFrame:
    """Members of each bucket with the first ``hubs`` of those outside its commonest component.

    Each pair across components has such a member.  A bucket with more of them stays ``open``.
    """
    main = (entries.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("all"))
            .select("bucket", F.col("top.label").alias("main"), (F.col("all") - F.col("top.n")).alias("outside")).where("outside > 0"))
    members = entries.join(main, "bucket")
    chosen = (members.where("label != main").withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("node")))
              .where(F.col("rank") <= hubs).select("bucket", "rank", F.col("node").alias("hub"), F.col("label").alias("hub_label")))
    joined, open_ = F.col("label") == F.col("hub_label"), (F.col("rank") == 1) & (F.col("outside") > hubs)
    return (members.join(chosen, "bucket").where((F.col("node") != F.col("hub")) & (~joined | open_))
            .select("bucket", "node", "n_shingles", "hub", joined.alias("joined"), open_.alias("open")))


def _smaller_buckets(families: DataFrame, labels: DataFrame, docs: DataFrame, nodes: DataFrame,
                     rule: NearDuplicateRule, tables: Scratch) -> DataFrame:
    """Buckets of members of a family that share a telling shingle and lie in several components.

    The shingles that the hub lacks are ordered by how many members have them, rare ones first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            smallest, joined = (batch.column(k).to_pylist() for k in (4, 5))
            found = [telling_shingles(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                      least, same, rule.percent)
                     for x, y, least, same in zip(batch.column(2), batch.column(3), smallest, joined)]
            lists = [pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *(len(f[k]) for f in found)]).astype(np.int32)),
                pa.array(np.concatenate([np.zeros(0, np.uint64), *(f[k] for f in found)]).view(np.int64))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists, pa.array([f[2] for f in found], pa.int64())],
                                             ["bucket", "node", "lacking", "others", "first"])

    own = families.select("bucket", "node", "n_shingles", "hub").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    hubs = labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
    members = tables.save(own.join(hubs, "hub", "left").withColumn("hub_label", F.coalesce("hub_label", "hub")))
    open_ = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"), F.min("label").alias("low"),
                                    F.max("label").alias("high")).where("low != high").select("bucket", "smallest")
    pairs = tables.save(members.join(open_, "bucket").select(
        "bucket", F.col("node").alias("a"), F.col("hub").alias("b"), "smallest", (F.col("label") == F.col("hub_label")).alias("joined")))
    found = tables.save(_with_sets(pairs, docs, nodes, rule, tables).select("bucket", "a", "sa", "sb", "smallest", "joined")
                        .mapInArrow(run, "bucket long, node long, lacking array<long>, others array<long>, first long"))
    lacking = found.select("node", "bucket", F.size("lacking").alias("n"), "first", F.explode("lacking").alias("shingle"))
    common = lacking.groupBy("bucket", "shingle").agg(F.count("*").alias("members")).where("members > 1")
    # A member's shingles that no other has come first of all, and form no bucket.
    one = Window.partitionBy("bucket", "node")
    ranked = lacking.join(common, ["bucket", "shingle"]).withColumn(
        "place", F.col("n") - F.count("*").over(one) + F.row_number().over(one.orderBy("members", "shingle")))
    keys = ranked.where("place <= first").select("bucket", "node", "shingle").unionByName(
        found.select("bucket", "node", F.explode("others").alias("shingle")))
    entries = tables.save(keys.select("node", F.xxhash64("bucket", "shingle").alias("bucket")).distinct())
    known = members.select("node", "n_shingles", "label").distinct()
    several = (entries.join(known, "node").groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low != high").select("bucket"))
    return entries.join(several, "bucket").join(known, "node").select("bucket", "node", "n_shingles", "label")


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links reach, the document
    itself included, and ``kept`` marks the document with that id.  Null texts
    and texts without words have no shingles and are linked with nothing.
    Repeated ids stay, and rows with the same id and other texts are told apart.  A row
    without an id has a component only if a linked one has an id.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with small_broadcasts(docs.sparkSession), Scratch(docs.sparkSession, "near-duplicates") as tables:
        features = tables.save(_features(docs, rule))
        nodes = tables.save(features.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", "signature", "bands")))
            .withColumn("node", F.monotonically_increasing_id()))
        bands = _shared_bands(nodes, tables)
        labels = tables.save(bands.select("node", F.col("node").alias("label")).distinct())
        likely_nodes = tables.save(nodes.drop("bands").join(labels, "node", "left_semi"))
        settled = {"joined": F.lit(False), "open": F.lit(False)}
        pairs, first = tables.save(_families(bands).withColumns(settled)), True
        while not pairs.isEmpty():
            new = pairs.where("not joined").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
            with Scratch(docs.sparkSession, "links") as own:
                likely = own.save(_plausible(new, likely_nodes, rule))
                links = own.save(_linked(_with_sets(likely, docs, likely_nodes, rule, own), rule))
                labels = tables.save(joined_labels(labels, links, own))
            with Scratch(docs.sparkSession, "buckets") as own:
                families, few = pairs.where("open"), None
                if first:
                    unsettled = own.save(_unsettled_bands(bands, labels))
                    families = own.save(_families(unsettled.where(F.col("n") > FEW)))
                    few = _pairs_across(unsettled.where(F.col("n") <= FEW)).withColumns(settled)
                if families.isEmpty():
                    pairs = few if first else families
                else:
                    entries = own.save(_smaller_buckets(families, labels, docs, likely_nodes, rule, own))
                    pairs = _outsider_pairs(entries, hubs=8)
                    pairs = pairs.unionByName(few) if first else pairs
                pairs, first = tables.save(pairs), False
        named = nodes.select("node", "set_key", "first_id").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
        found = features.select("doc_id", "n_shingles", "set_key").join(
            named.join(smallest, "label").select("set_key", "component_id"), "set_key", "left")
        component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        return saved(found.select("doc_id", "n_shingles", component.alias("component_id"),
                                  F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")), "near-duplicates")
