"""Recursive set similarity join: split regions in Spark until each can be joined in one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm import arrays
from lakeferry.llm.frames import Columns, map_groups, store
from lakeferry.llm.jaccard import metric

# A set's weight is its shingle count, floored at this value to also bound the pairs per task.
_MIN_WEIGHT = 1_000

_ASSIGNMENT_SCHEMA = (
    "region long, doc_id long, shingles array<long>, children array<long>, "
    "pivot long, distance double, is_core boolean"
)


@dataclass(frozen=True)
class RegionJoin:
    """Finds similar pairs within each region, given rows of `region`, `doc_id` and `shingles`.

    Attributes:
        task_weight: Approximate maximum total weight that one task joins at a time.
        lists_all: Whether to return all similar pairs, rather than just enough to preserve the
            connected components.
    """

    threshold: metric.Threshold
    task_weight: int
    lists_all: bool = False

    def links(self, members: DataFrame) -> DataFrame:
        """Return pairs of document ids, possibly with duplicates.

        With `lists_all`, every pair meets the threshold and includes its `similarity`.
        """
        pair_dfs = []
        while True:
            members = store(members, "regions")
            weights = members.groupBy("region").agg(
                F.sum(_row_weight()).alias("weight")
            )
            large = store(
                weights.where(col("weight") > self.task_weight), "large-regions"
            )
            if large.isEmpty():
                return reduce(DataFrame.union, pair_dfs, self._join_in_tasks(members))
            assigned = store(self._place(members.join(large, "region")), "placed")
            splittable = store(
                _find_splittable_regions(assigned, large), "divisible-regions"
            )
            tiles = self._tiles(assigned.join(splittable, "region", "left_anti"))
            small = members.join(large, "region", "left_anti")
            pair_dfs.append(self._join_in_tasks(small.unionByName(tiles)))
            if not self.lists_all:
                pair_dfs.append(assigned.where("is_core").select("doc_id", "pivot"))
            if splittable.isEmpty():
                return reduce(DataFrame.union, pair_dfs)
            to_split = assigned.join(splittable, "region", "left_semi")
            members = _assign_child_region(
                to_split.withColumn("child", explode("children")), "child"
            )

    def _join_in_tasks(self, members: DataFrame) -> DataFrame:
        def join_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            pairs = []
            ids = batch["doc_id"].to_numpy()
            sets = arrays.from_list_array(batch["shingles"])
            starts = arrays.run_starts(batch["region"].to_numpy())
            for row_indices in np.split(np.arange(len(ids)), starts[1:]):
                row_indices = row_indices[np.argsort(ids[row_indices])]
                pairs += self._join_region(
                    ids[row_indices], [sets[i] for i in row_indices]
                )
            yield [np.concatenate(values) for values in zip(*pairs)]

        schema = "one long, other long" + (
            ", similarity double" if self.lists_all else ""
        )
        return map_groups(
            members.repartition("region"), "region", join_batch, schema, min_rows=500
        )

    def _join_region(self, ids: np.ndarray, sets: list[np.ndarray]) -> list[Columns]:
        if not self.lists_all:
            roots = ids[metric.cluster_sets(sets, self.threshold)]
            return [[ids[ids != roots], roots[ids != roots]]]
        links = metric.iter_links(sets, self.threshold)
        return [
            [ids[left], ids[right], similarity] for left, right, similarity in links
        ]

    def _place(self, members: DataFrame) -> DataFrame:
        """Sample pivots for each large region and assign its members to child regions.

        `distance` is measured to the region's most central `pivot`, and `is_core` marks members
        that meet the similarity threshold with it. Core members are not compared with each other,
        so `is_core` is always false with `lists_all`.
        """
        n_buckets = self._parts_for(col("weight"))
        row_hash = xxhash64("region", "doc_id", "shingles")
        sampled = members.groupBy(
            "region", "weight", pmod(row_hash, metric.PIVOT_CANDIDATES)
        ).agg(
            min_by(struct("doc_id", "shingles", row_hash.alias("lot")), row_hash).alias(
                "member"
            )
        )
        all_buckets = explode(sequence(lit(0), n_buckets - 1)).alias("part")
        candidates = sampled.select("region", "member.*", all_buckets)
        salted = members.select(
            "region", "shingles", "doc_id", pmod(row_hash, n_buckets).alias("part")
        )
        combined = salted.unionByName(candidates, allowMissingColumns=True)
        partitioned = combined.withColumn(
            "task", xxhash64("region", "part")
        ).repartition("task")

        def assign_children(batch: pa.RecordBatch) -> Iterator[Columns]:
            member_rows = batch.filter(pc.is_null(batch["lot"]))
            if not len(member_rows):
                return
            sample = batch.filter(pc.is_valid(batch["lot"])).sort_by("lot")
            pivots = sample.take(
                metric.choose_pivots(arrays.from_list_array(sample["shingles"]))
            )
            sets = (
                arrays.from_list_array(side["shingles"])
                for side in (pivots, member_rows)
            )
            split = metric.split_by_pivots(*sets, self.threshold)
            children = arrays.to_list_array(
                [np.flatnonzero(in_region) for in_region in split.regions.T]
            )
            passthrough_cols = [
                member_rows[name] for name in ("region", "doc_id", "shingles")
            ]
            central_pivot = pa.repeat(pivots["doc_id"][0], len(member_rows))
            is_core = split.linked[0] & (not self.lists_all)
            yield [
                *passthrough_cols,
                children,
                central_pivot,
                split.distances[0],
                is_core,
            ]

        return map_groups(partitioned, "task", assign_children, _ASSIGNMENT_SCHEMA)

    def _tiles(self, assigned: DataFrame) -> DataFrame:
        """Build task-sized tiles for regions that pivots cannot split, such as near-duplicates.

        Core members are already connected through the pivot. Each fringe (non-core) bucket is
        paired with every other, and with the core members that the triangle inequality cannot
        rule out.
        """
        is_core = col("is_core")
        region_stats = assigned.groupBy("region").agg(
            self._parts_for(F.sum(when(~is_core, _row_weight()).otherwise(0))).alias(
                "n_fringe"
            ),
            self._parts_for(F.sum(when(is_core, _row_weight()).otherwise(0))).alias(
                "n_core"
            ),
            F.min(when(~is_core, col("distance"))).alias("fringe_distance"),
        )
        n_fringe = col("n_fringe")
        n_core = col("n_core")
        row_hash = xxhash64("doc_id", "shingles")
        bucket = when(is_core, n_fringe + pmod(row_hash, n_core)).otherwise(
            pmod(row_hash, n_fringe)
        )
        distance_bound = col("distance") + self.threshold.radius + metric.EPSILON
        max_paired_bucket = when(is_core, n_fringe).otherwise(n_fringe + n_core) - 1
        tiled = (
            assigned.join(store(region_stats, "tile-shapes"), "region")
            .where(distance_bound >= col("fringe_distance"))
            .withColumn("partner", explode(sequence(lit(0), max_paired_bucket)))
            .withColumn("tile", sort_array(array(bucket, "partner")))
        )
        return _assign_child_region(tiled, "tile")

    def _parts_for(self, weight: Column) -> Column:
        """Return the number of buckets to split `weight` into so that two fit in one task."""
        return ceil(2 * weight / self.task_weight)


def _row_weight() -> Column:
    return greatest(size("shingles"), lit(_MIN_WEIGHT))


def _find_splittable_regions(
    assigned: DataFrame, large_regions: DataFrame
) -> DataFrame:
    """Return regions where splitting sufficiently reduces the pair count, including overlaps."""
    children = assigned.select(
        "region", _row_weight().alias("own"), explode("children").alias("child")
    )
    child_costs = children.groupBy("region", "child").agg(
        F.pow(F.sum("own"), 2).alias("square")
    )
    split_costs = child_costs.groupBy("region").agg(F.sum("square").alias("pairs"))
    should_split = col("pairs") <= metric.MAX_SPLIT_COST_RATIO * F.pow("weight", 2)
    return (
        split_costs.join(large_regions, "region").where(should_split).select("region")
    )


def _assign_child_region(df: DataFrame, child_column: str) -> DataFrame:
    return df.select(
        xxhash64("region", child_column).alias("region"), "doc_id", "shingles"
    )
