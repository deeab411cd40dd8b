"""The website funnel as a stage tree.

``funnel_stages`` lists each stage (a site counter column), its parent stage
and its conversion rate in percent of the parent.  The table has a fixed, tiny
size (one row per counter column), so it is read to the driver once, checked,
and turned into column expressions; the fact rows never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeboard import schemas


@dataclass(frozen=True)
class Stage:
    stage: str
    parent: str | None
    rate_pct: float
    pos: int


def read_stages(funnel_stages: DataFrame) -> list[Stage]:
    """The stage rows, ordered by position."""
    rows = funnel_stages.collect()
    out = [Stage(r["stage"], r["parent_stage"], r["rate_pct"], r["stage_pos"]) for r in rows]
    return sorted(out, key=lambda s: (s.pos if s.pos is not None else 1 << 30, s.stage))


def stage_pairs(stages: list[Stage]) -> list[Stage]:
    """Stages with a parent, where both are counter columns of the site table."""
    counters = set(schemas.SITE_COUNTERS)
    return [s for s in stages if s.parent is not None and s.stage in counters and s.parent in counters]


def pairs_column(stages: list[Stage]) -> Column:
    """An array of (stage, parent_stage, value, parent_value, rate_pct) per row."""
    items = [
        F.struct(
            F.lit(s.stage).alias("stage"),
            F.lit(s.parent).alias("parent_stage"),
            F.col(s.stage).alias("value"),
            F.col(s.parent).alias("parent_value"),
            F.lit(s.rate_pct).cast("double").alias("rate_pct"),
        )
        for s in stage_pairs(stages)
    ]
    return F.array(*items)


def projected_stages(start: Column, stages: list[Stage]) -> dict[str, Column]:
    """Carry ``start`` through the tree: the root stage gets start x rate / 100,
    every other stage its parent's value x rate / 100, unrounded."""
    by_name = {s.stage: s for s in stages}
    exprs: dict[str, Column] = {}

    def value(name: str, depth: int = 0) -> Column:
        if depth > len(stages):
            raise ValueError("funnel_stages has a cycle")
        if name in exprs:
            return exprs[name]
        s = by_name[name]
        base = start if s.parent is None else value(s.parent, depth + 1)
        exprs[name] = base * F.lit(s.rate_pct) / F.lit(100.0)
        return exprs[name]

    for s in stages:
        value(s.stage)
    return exprs
