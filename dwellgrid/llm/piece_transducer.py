"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model file is compiled into three parts:

* the normaliser, which writes spaces as the mark U+2581 and puts one before the text,
* the pieces, as arcs that read their characters and write their id,
* the byte fallback, as arcs that read one character outside the vocabulary and
  write the ids of its UTF-8 bytes.

A state is a place in the text with the last piece read.  For a model of the
merge (BPE) kind, an arc weighs 0 if merging the last piece and the new one
together gives just these two, else infinity; a text has one path of finite
weight, which is what merging the whole text gives.  So composing with an input
and taking the shortest path in the tropical semiring keeps one live state for
each place.

No piece spans certain neighbours, such as a letter and a full stop.  The
transducer is therefore composed with the parts between them, and the paths of
frequent parts are remembered.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

SPACE = "▁"
INFINITY = float("inf")
_TRANSDUCERS: dict[int, "PieceTransducer"] = {}

# Character classes between which texts may be cut when no piece spans them.
_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "other": rf"[^\p{{L}}\p{{N}}{SPACE}]"}


def _class(c: str) -> str:
    kind = unicodedata.category(c)[0]
    return {"L": "letter", "N": "digit"}.get(kind, "other")


class PieceTransducer:
    """Encodes and decodes with the pieces of one SentencePiece model of the merge kind."""

    def __init__(self, model: bytes, remember: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = proto.SentencePiece
        trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or normalizer.precompiled_charsmap:
            raise ValueError("needs a merge model with byte fallback and the identity normaliser")
        if normalizer.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("needs a model that keeps white space, as a prefix")
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes_ = [k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.longest = max(map(len, self.ids))
        self.raw = [b""] * len(proto.pieces)
        for p, k in self.ids.items():
            self.raw[k] = p.replace(SPACE, " ").encode()
        for value, k in enumerate(self.bytes_):
            self.raw[k] = bytes([value])
        self.edges: dict[str, tuple | None] = {}
        self.arcs: dict[tuple[str, str], float] = {}
        self.paths: dict[str, bytes] = {}
        self.remember = remember
        self.parts = regex.compile(self._cuts())

    def _cuts(self) -> str:
        """A pattern for the longest parts inside which pieces may span neighbours."""
        spans = {(_class(a), _class(b)) for p in self.ids for a, b in zip(p, p[1:]) if SPACE not in (a, b)}
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        if inner:
            return r"(?s).+"
        body = "|".join(
            "(?:" + _CLASSES[k] + ("+" if (k, k) in spans else "")
            + "".join(f"(?:{_CLASSES[b]}.*?(?={SPACE}|$))?" for a, b in sorted(spans) if a == k and b != k) + ")"
            for k in _CLASSES)
        return rf"(?s){SPACE}*(?:{body})|{SPACE}+"

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """How merging builds ``piece``: the symbols that stand at its right and at its left end.

        Each comes with the score of the merge that absorbs it, -infinity for
        the piece itself.  None if merging its characters gives something else.
        """
        if piece not in self.edges:
            symbols, scores = list(piece), self.scores
            right, left = [(symbols[-1], -INFINITY)], [(symbols[0], -INFINITY)]
            while len(symbols) > 1:
                best, at = -INFINITY, -1
                for k in range(len(symbols) - 1):
                    score = scores.get(symbols[k] + symbols[k + 1], -INFINITY)
                    if score > best:
                        best, at = score, k
                if at < 0:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
                if at == len(symbols) - 1:
                    right[-1] = (right[-1][0], best)
                    right.append((symbols[-1], -INFINITY))
                if at == 0:
                    left[-1] = (left[-1][0], best)
                    left.append((symbols[0], -INFINITY))
            self.edges[piece] = (right, left) if len(symbols) == 1 else None
        return self.edges[piece]

    def weight(self, last: str, piece: str) -> float:
        """Weight of the arc that reads ``piece`` after ``last`` ("" at the start of a part).

        It is infinite if some merge across the border comes before the merges
        that absorb the symbols on both its sides; of equal merges the left one
        comes first.
        """
        here = self._edges(piece)
        if here is None:
            return INFINITY
        if last not in self.ids:
            return 0.0
        scores = self.scores
        for x, x_gone in self._edges(last)[0]:
            for y, y_gone in here[1]:
                score = scores.get(x + y)
                if score is not None and score > x_gone and score >= y_gone:
                    return INFINITY
        return 0.0

    def shortest_path(self, part: str) -> list[int]:
        """Ids along the one path of finite weight through ``part``.

        Long pieces are tried first.  A state that no finite arc leaves is dead
        and is not entered again, so the search is linear in the text.
        """
        ids, arcs, total = self.ids, self.arcs, len(part)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, last, size = 0, "", min(self.longest, total)
        while at < total:
            for k in range(size, 0, -1):
                piece = part[at:at + k]
                if piece in ids:
                    arc = last, piece
                    weight = arcs.get(arc)
                    if weight is None:
                        weight = arcs[arc] = self.weight(last, piece)
                    if not weight and (not dead or (at + k, piece) not in dead):
                        break
            else:
                if size and part[at] not in ids:
                    piece = part[at]  # outside the vocabulary: byte fallback
                else:
                    piece = path.pop()
                    dead.add((at, piece))
                    at, size, last = at - len(piece), len(piece) - 1, path[-1] if path else ""
                    continue
            path.append(piece)
            at, last = at + len(piece), piece
            size = min(self.longest, total - at)
        out: list[int] = []
        for piece in path:
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.bytes_[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        if len(self.paths) > self.remember:
            self.paths.clear()
        if len(self.arcs) > self.remember:
            self.arcs.clear()
        parts = self.parts.findall(self.prefix + text.replace(" ", SPACE))
        paths = self.paths
        for p in set(parts).difference(paths):
            path = np.array(self.shortest_path(p), dtype=np.int32).tobytes()
            if len(p) <= 64:
                paths[p] = path
            else:
                return self._encode_rare(parts)
        return np.frombuffer(b"".join(map(paths.__getitem__, parts)), dtype=np.int32)

    def _encode_rare(self, parts: list[str]) -> np.ndarray:
        """As ``encode``, for texts with long parts, which are not remembered."""
        return np.concatenate([np.array(self.shortest_path(p), dtype=np.int32) if p not in self.paths
                               else np.frombuffer(self.paths[p], dtype=np.int32) for p in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _transducer(model: bytes) -> PieceTransducer:
    """One transducer for each Python worker, so that its paths serve later tasks."""
    key = hash(model)
    if key not in _TRANSDUCERS:
        _TRANSDUCERS[key] = PieceTransducer(model)
    return _TRANSDUCERS[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` with piece_ids, n_pieces and round_trip.

    ``round_trip`` tells whether decoding the ids gives the text back.  It is
    false only for texts that hold the mark U+2581 itself, which reads as a
    space.  Null texts count as empty: no ids, round trip true.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    own = ["piece_ids", "n_pieces", "round_trip"]
    kept = docs.select([c for c in docs.columns if c.lower() not in own])
    at, names = [c.lower() for c in kept.columns].index("text"), [*kept.columns, *own]
    schema = StructType([*kept.schema, StructField("piece_ids", ArrayType(IntegerType())),
                         StructField("n_pieces", LongType()), StructField("round_trip", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _transducer(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                codes, same = [], []
                for text in part.column(at).to_pylist():
                    codes.append(coder.encode(text or ""))
                    same.append(coder.decode(codes[-1]) == (text or ""))
                sizes = np.array([len(c) for c in codes], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(codes)))
                yield pa.RecordBatch.from_arrays([*part.columns, ids, pa.array(sizes), pa.array(same, pa.bool_())],
                                                 names)

    return kept.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its piece_ids (null: null)."""

    @F.pandas_udf("string")
    def decoded(ids):
        coder = _transducer(model)
        return ids.map(lambda x: None if x is None else coder.decode(np.asarray(x, dtype=np.int32)))

    return encoded.withColumn("decoded", decoded("piece_ids"))
