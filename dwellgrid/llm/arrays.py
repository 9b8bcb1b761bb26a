"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_total(values: Column, block: int = 512) -> Column:
    """Sums up to and with each element of an array of longs, in blocks so that it stays linear."""
    none = F.array().cast("array<bigint>")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")),
                         lambda b: F.slice(values, b * block + 1, F.lit(block)))
    inner = F.transform(blocks, lambda x: F.aggregate(
        x, none, lambda a, v: F.array_append(a, F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)) + v)))
    before = F.aggregate(inner, F.array(F.lit(0).cast("long")), lambda a, x: F.array_append(
        a, F.get(a, F.size(a) - 1) + F.get(x, F.size(x) - 1)))
    sums = F.flatten(F.zip_with(inner, F.slice(before, 1, F.size(inner)), lambda x, o: F.transform(x, lambda v: v + o)))
    return F.when(F.size(values) > 0, sums).otherwise(none)
