"""Shared inputs of one job run, built once and reused by later steps."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.operators import cells as cells_op
from dwellgrid.operators import regions as regions_op
from dwellgrid.operators.fixes import parse_fixes, valid_fixes
from dwellgrid.operators.stays import stay_points
from dwellgrid.params import DEFAULT, Params
from dwellgrid.session import checkpoint_root, use_utc
from dwellgrid.sources.tables import read_raw_fixes, read_table


class Run:
    """Lazily built tables of one job over one data folder.

    Expensive results (stay points, region cells) are checkpointed the first
    time they are needed, so a job that uses them several times computes them
    once and survives executor loss without recomputing the segmentation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, params: Params = DEFAULT, raw: DataFrame | None = None):
        use_utc(spark)
        checkpoint_root(spark)
        self.spark, self.data_dir, self.params = spark, data_dir, params
        if raw is not None:
            self.raw = raw
        self._stays: dict[str, DataFrame] = {}
        self._region_cells: dict[tuple, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_fixes(self.spark, self.data_dir)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid typed fixes, copies not yet removed (the segmentation removes
        them inside its own per-user shuffle)."""
        return valid_fixes(self.raw)

    @cached_property
    def fixes(self) -> DataFrame:
        """Valid typed fixes, one per seq."""
        return parse_fixes(self.raw)

    def stays(self, rule: str = "include") -> DataFrame:
        if rule not in self._stays:
            self._stays[rule] = stay_points(self.valid, rule, self.params)
        return self._stays[rule]

    def stay_cells(self, rule: str = "include") -> DataFrame:
        return cells_op.with_cells(self.stays(rule))

    def counts(self, rule: str = "include") -> DataFrame:
        return cells_op.cell_counts(self.stays(rule))

    def scoped(self, scopes: str = "bands", rule: str = "include") -> DataFrame:
        return cells_op.with_scope(self.counts(rule), scopes, self.params.n_scopes)

    def region_cells(self, region_rule: str = "last_seed", scopes: str = "bands",
                     stay_rule: str = "include") -> DataFrame:
        key = (region_rule, scopes, stay_rule)
        if key not in self._region_cells:
            scoped = self.scoped(scopes, stay_rule)
            if region_rule == "last_seed":
                rc = regions_op.region_cells_last_seed(scoped)
            elif region_rule == "exclusive":
                rc = regions_op.region_cells_exclusive(scoped)
            else:
                raise ValueError(f"unknown region rule {region_rule!r}; expected one of {regions_op.RULES}")
            self._region_cells[key] = rc.checkpoint(eager=True)
        return self._region_cells[key]

    def regions(self, region_rule: str = "last_seed", scopes: str = "bands",
                stay_rule: str = "include") -> DataFrame:
        return regions_op.summarize_regions(
            self.region_cells(region_rule, scopes, stay_rule), self.counts(stay_rule), self.params)

    def exclusive_membership(self) -> DataFrame:
        """Each stay point with the seed of its kept exclusive region (or nulls)."""
        rc = self.region_cells("exclusive", "one")
        kept = regions_op.kept_region_cells(rc, self.regions("exclusive", "one"))
        return (self.stay_cells().join(kept.select("cell_x", "cell_y", "seed_x", "seed_y"),
                                       ["cell_x", "cell_y"], "left"))

    def towns(self) -> DataFrame:
        return self.table("towns")

