"""Personal data in texts: patterns propose spans, checksums confirm, nearby words adjust the score.

Everything is a Spark SQL expression.  A pattern's matches and the texts between
them have lengths, and their running sums are the places of the spans.

All patterns are written so that a search reads a text once: they start only
where a run of their characters starts, and their loops give nothing back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.arrays import running_total

@dataclass(frozen=True)
class SpanKind:
    """One kind of personal data.

    ``marker`` is a text that every match holds, or a pattern for one, so that
    most texts are not searched.  ``check`` takes the matched text.  ``score`` is
    what a confirmed match starts with; each of ``words`` near it adds ``boost``.
    Near are the ``REACH`` characters before and after it, up to the next match on
    each side.  Before a next match, words count only up to a sign that ends the
    remark, as later ones speak of that match.  In a list, what one match gains
    from its words holds for all.  A span counts from ``LEAST`` on.
    """

    name: str
    pattern: str
    marker: str
    check: object = None
    score: float = 1.0
    words: tuple[str, ...] = field(default=())
    boost: float = 0.5


REACH = 40
LEAST = 0.5
# What stands between the members of a list.
SEPARATOR = r"(?i)^\s*+(?:[,;/|&]|[,;]?\s*+(?:and|or|und|oder|et|ou|y|o))\s*+$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: d.try_cast("int"))
    total = F.aggregate(F.transform(digits, lambda d, k: F.when(k % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))),
                        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an account number (country, check digits, account) leaves 1 modulo 97, letters read as 10 to 35."""
    plain = F.upper(F.regexp_replace(match, "[^A-Za-z0-9]", ""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda a, c: F.when(c >= "A", a * 100 + F.ascii(c) - 55).otherwise(a * 10 + c.try_cast("int")) % 97)
    return rest == 1


def _address_parts(match: Column) -> Column:
    """Whether no part of a dotted address exceeds 255."""
    return F.forall(F.split(match, r"\."), lambda p: p.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _count_between(low: int, high: int):
    return lambda match: F.length(_digits(match)).between(low, high)


# In the order in which spans that start together are listed.
KINDS = (
    SpanKind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    SpanKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _address_parts),
    SpanKind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
             lambda m: _count_between(12, 19)(m) & luhn(m)),
    SpanKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _count_between(9, 15)),
    SpanKind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+"
             r"(?:\x20[A-Z0-9]{1,3})?+)(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", mod_97),
    # A number without a country code is one only near a word that says so.
    SpanKind("local_phone", r"(?<![0-9+.()-])(?<![0-9][\x20])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}(?:[\x20-]?[0-9]{2,4}){0,2}+(?![0-9.-])",
             r"(?i)phone|tel|call|mobil|fax", _count_between(7, 13), 0.2,
             (r"phone", r"\btel", r"\bcall", r"mobil", r"\bfax")),
)


BASE_KINDS = ("email", "ip", "card", "phone")


def _searched(text: Column, kind: SpanKind) -> tuple[Column, Column]:
    """The matches of a pattern and the texts before each and after the last; no match where the marker is missing."""
    there = F.contains(text, F.lit(kind.marker)) if len(kind.marker) == 1 else text.rlike(kind.marker)
    return (F.when(there, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
            F.when(there, F.split(text, kind.pattern, -1)).otherwise(F.array(text)))


def _near(match: str, gap: str, k: Column) -> Column:
    """Text near match ``k`` that can say what it is."""
    after = F.get(gap, k + 1)
    remark = F.when(k + 1 < F.size(match), F.regexp_extract(after, r"^([^,;.)\]/|\n]*+)[,;.)\]/|\n]", 1)).otherwise(after)
    masks = rf"\[(?:{'|'.join(kind.name for kind in KINDS)})\]?"  # of other kinds, when masked before
    return F.concat(F.right(F.get(gap, k), F.lit(REACH)), F.lit("\n"), F.regexp_replace(F.left(remark, F.lit(REACH)), masks, " "))


def _scores(match: str, gap: str, kind: SpanKind) -> Column:
    """Score of each match by its kind, its checksum and the words near it."""
    def own(m: Column, k: Column) -> Column:
        score = F.lit(kind.score)
        if kind.words:
            near = _near(match, gap, k)
            for word in kind.words:
                score = score + F.when(near.rlike("(?i)" + word), kind.boost).otherwise(0.0)
        return score if kind.check is None else F.when(kind.check(m), score).otherwise(0.0)

    scores = F.transform(match, own)
    if not kind.words:
        return scores

    def sign(m: Column, k: Column) -> Column:
        """c for a confirmed match, u for an unconfirmed one, x for none; a bar where no list goes on."""
        linked = (k > 0) & F.get(gap, k).rlike(SEPARATOR)
        return F.concat(F.when(linked, "").otherwise("|"), F.when(own(m, k) >= LEAST, "c").when(own(m, k) > 0, "u").otherwise("|x|"))

    lists = F.split(F.array_join(F.transform(match, sign), ""), r"\|")
    signs = F.array_join(F.transform(lists, lambda x: F.when(x.contains("c"), F.translate(x, "u", "c")).otherwise(x)), "")
    return F.zip_with(scores, F.slice(F.split(signs, ""), F.lit(1), F.size(match)),
                      lambda s, c: F.when(c == "c", F.greatest(s, F.lit(kind.score + kind.boost))).otherwise(s))


def _confirmed(match: str, gap: str, kind: SpanKind, place: int) -> Column:
    """Spans of the confirmed matches of one kind; null without a match."""
    gaps = F.slice(gap, F.lit(1), F.size(match))
    ends = running_total(F.zip_with(gaps, match, lambda g, m: (F.length(g) + F.length(m)).cast("long")))
    pairs = F.zip_with(match, _scores(match, gap, kind), lambda m, s: F.struct(F.length(m).alias("length"), s.alias("score")))
    spans = F.zip_with(pairs, ends, lambda x, end: F.struct(
        (end - x["length"]).alias("start"), F.lit(place).alias("place"), end.alias("end"), x["score"].alias("score"), F.lit(kind.name).alias("kind")))
    return F.when(F.size(match) > 0, F.filter(spans, lambda s: s["score"] >= LEAST))


def find_personal_data(docs: DataFrame, kinds: tuple[SpanKind, ...] = KINDS) -> DataFrame:
    """All columns of ``docs`` with ``spans``: kind, start, end (code points, end exclusive) and score.

    Spans of one kind do not overlap; those of different kinds may.  They are
    ordered by start, then by the order of ``kinds``.  Null and empty texts have
    none.  A column of ``docs`` named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kept = docs.select([c for c in docs.columns if c.lower() != "spans"])
    found = kept
    for k, kind in enumerate(kinds):
        matches, gaps = _searched(text, kind)
        found = found.withColumns({f"_match{k}": matches, f"_gap{k}": gaps})
    lists = [_confirmed(f"_match{k}", f"_gap{k}", kind, k) for k, kind in enumerate(kinds)]
    every = F.array_sort(F.flatten(F.filter(F.array(*lists), lambda x: x.isNotNull())))
    return found.select(*kept.columns, F.transform(every, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"))).alias("spans"))


def span_digest(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a hash of them, and all spans as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == k), False)).cast("long").alias(f"n_{k}")
              for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, kinds: tuple[SpanKind, ...] = KINDS) -> DataFrame:
    """``docs`` with each confirmed span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Kinds are masked one after the other, so where spans overlap the first kind wins.
    Null texts stay null.
    """
    masked = docs
    for kind in kinds:
        matches, gaps = _searched(F.col("text"), kind)
        masked = masked.withColumns({"_match": matches, "_gap": gaps})
        masked = masked.withColumn("text", F.when(F.size("_match") > 0, _joined(kind)).otherwise(F.col("text"))).drop("_match", "_gap")
    return masked


def _joined(kind: SpanKind) -> Column:
    """The text again, with confirmed matches replaced."""
    written = F.zip_with("_match", _scores("_match", "_gap", kind), lambda m, s: F.when(s >= LEAST, f"[{kind.name}]").otherwise(m))
    return F.array_join(F.zip_with("_gap", written, lambda g, m: F.concat(g, F.coalesce(m, F.lit("")))), "")
