"""Select and sort the rows for all row requests in a single query plan.

Requests with the same tenant, interval and sort keys share a view. Each table row is joined to
the views it belongs to, and each view's sort keys determine the row's sort values.

Most lookups are ranked during the table scan. One more scan materializes the candidate rows of all
views that may be too large for that, so the passes that partition them don't rescan the table.
Candidates that need no splitting are materialized separately and read only once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from lakeferry import tuning
from lakeferry.functions.arithmetic import (
    MICROS_PER_DAY,
    ceil_div,
    micros_between,
    time_literal,
)
from lakeferry.functions.columns import SortKey, column, nested_literal
from lakeferry.operators.asks import DAYS, KEYS, RequestUsage, choose_by_name
from lakeferry.operators.filters import is_recent, prefilter_by_tenants
from lakeferry.operators.groups import POSITION, GroupPartitions, cut_into_parts
from lakeferry.operators.joins import collect_pushdown_keys
from lakeferry.operators.lanes import fan_out_join
from lakeferry.operators.lookup import TenantSizes
from lakeferry.operators.top_rows import (
    SHORT_LIMIT,
    prune_by_sample_cutoff,
    top_n_per_group,
)
from lakeferry.operators.views import LIMIT, TIERS, VIEW, NumberedViews, aggregate_views
from lakeferry.session import configured
from lakeferry.sources.lake import LakeTable
from lakeferry.storage import materialize, materialize_if_needed, materialize_by_label

_ALL_TENANTS = "*"
_IS_SHORT = f"{LIMIT} <= {SHORT_LIMIT}"
_IN_INTERVAL = f"{DAYS} IS NULL OR _age <= {DAYS}"
_CUTOFF_SAMPLE = 1 / 64

# Short views that differ only in their interval share a sweep: one top-N pass per age bucket.
# A view's top N rows are a subset of the top N rows of the age buckets it covers.
_SWEEP_GROUP = ["_age", "_sweep"]

# Candidate categories: sweeps, long views that fit in one task, and long views that may not.
_PILE = "_pile"
_SWEPT = "swept"
_ORDINARY = "ordinary"
_LARGE = "large"


def with_view(requests: DataFrame) -> DataFrame:
    """Add the `VIEW` key to each row request."""
    days = coalesce(col(DAYS).cast("string"), lit(""))
    view = concat_ws("|", days, coalesce("tenant_id", lit(_ALL_TENANTS)), KEYS)
    return requests.withColumn(VIEW, view)


def is_lookup_view() -> Column:
    return col(VIEW).startswith("|")


def candidate_size_scope(table: LakeTable) -> AbstractContextManager:
    """For a large table, temporarily cap the small-input threshold so no hot group is missed."""
    if tuning.is_small(table.rows):
        return nullcontext()
    spark = table.rows.sparkSession
    max_rows = min(
        tuning.SMALL_INPUT_ROWS.get(spark), tuning.HOT_GROUP_MIN_ROWS.get(spark)
    )
    return configured(spark, {tuning.SMALL_INPUT_ROWS.key: max_rows})


@dataclass
class _PlanBranches:
    """Query plan branches, grouped by the request type they can serve."""

    lookups: list[NumberedViews] = field(default_factory=list)
    either: list[NumberedViews] = field(default_factory=list)
    recents: list[NumberedViews] = field(default_factory=list)


@dataclass(frozen=True)
class RowSelection:
    """Ranks each view's rows up to its largest limit and selects `columns`."""

    table: LakeTable
    columns: Sequence[str]
    usage: RequestUsage
    now: datetime
    sizes: TenantSizes

    def numbered(self, requests: DataFrame) -> NumberedViews:
        branches = self._branches(requests)
        return reduce(
            NumberedViews.union, branches.lookups + branches.either + branches.recents
        )

    def numbered_apart(
        self, requests: DataFrame
    ) -> tuple[NumberedViews, NumberedViews | None]:
        """Return separate `numbered` results for lookups and for recent-row requests, if any.

        Filtering `numbered` instead would still scan and shuffle the other request type's rows.
        """
        branches = self._branches(requests)
        lookups = reduce(NumberedViews.union, branches.lookups + branches.either)
        if not self.usage.intervals:
            return lookups, None
        recents = reduce(NumberedViews.union, branches.either + branches.recents)
        return lookups.where(is_lookup_view()), recents.where(~is_lookup_view())

    def _branches(self, requests: DataFrame) -> _PlanBranches:
        views = aggregate_views(requests, ["tenant_id", DAYS, KEYS])
        views = views if tuning.is_tiny(views) else materialize(views, "views")
        lookups = views.where(f"{DAYS} IS NULL")
        recents = views.where(f"{DAYS} IS NOT NULL")
        if not self.usage.has_row_lookups:
            return self._set_aside(recents, tenants=[])
        can_broadcast = tuning.fits_broadcast(lookups)
        direct, deferred = self._number_directly(lookups, can_broadcast)
        tenants = (
            []
            if deferred is None
            else collect_pushdown_keys(self.table.keyed(deferred), self.table.tenant)
        )
        if tenants != []:
            remaining_views = recents.unionByName(deferred)
            branches = self._set_aside(
                remaining_views, tenants, short_lookups=not can_broadcast
            )
        else:
            branches = (
                self._set_aside(recents, [])
                if self.usage.intervals
                else _PlanBranches()
            )
        branches.lookups.append(direct)
        return branches

    def _number_directly(
        self, views: DataFrame, can_broadcast: bool
    ) -> tuple[NumberedViews, DataFrame | None]:
        """Rank the lookup views that fit in one task, and also return any that may not, or None."""
        if not can_broadcast:
            hot_tenants = materialize_if_needed(
                self._heavy_tenants(views), "heavy-tenants"
            )
            regular_views = views.join(hot_tenants, "tenant_id", "left_anti")
            return self._sorted_where_joined(regular_views), views.join(
                hot_tenants, "tenant_id"
            )
        short_ranked = self._limited(views.where(_IS_SHORT))
        long_views = views.where(f"NOT {_IS_SHORT}")
        if tuning.is_small(self.table.rows):
            return (
                short_ranked.union(self._sorted_where_joined(broadcast(long_views))),
                None,
            )
        return short_ranked, long_views

    def _limited(self, views: DataFrame) -> NumberedViews:
        """Broadcast the short views and prune rows beyond the top N before any shuffle."""
        sort_values, order = self._sorting
        rows = prefilter_by_tenants(self.table, views).rows
        joined = rows.join(broadcast(self.table.keyed(views)), self.table.tenant)
        limit = self.usage.longest_short_limit
        top_rows = top_n_per_group(
            joined.withColumns(sort_values), [VIEW], order, limit
        )
        return NumberedViews.of_short(
            top_rows if limit else top_rows.limit(0), self.columns
        )

    def _sorted_where_joined(self, views: DataFrame) -> NumberedViews:
        """Rank each view's rows, reusing the join's tenant partitioning if the join shuffles."""
        sort_values, order = self._sorting
        joined = self.table.rows.join(self.table.keyed(views), self.table.tenant)
        unsplit = GroupPartitions(
            joined.withColumns(sort_values), [self.table.tenant, VIEW], order
        )
        return NumberedViews.of(unsplit, self.columns)

    def _heavy_tenants(self, views: DataFrame) -> DataFrame:
        """Return the tenants whose row count times view count is too large for one task."""
        counts = views.groupBy("tenant_id").count().join(self.sizes.rows, "tenant_id")
        max_rows = tuning.HOT_GROUP_MIN_ROWS.get(views.sparkSession)
        return counts.where(col("count") * col("n_rows") > max_rows).select("tenant_id")

    def _set_aside(
        self, views: DataFrame, tenants: list | None, short_lookups: bool = False
    ) -> _PlanBranches:
        """Rank the rows of `views` from materialized candidates.

        `tenants` lists the lookup tenants, or is None if there are too many to push down.
        Unless `short_lookups` is set, all lookup views are assumed to be long.
        """
        scope = coalesce(_tenant_scope(column("tenant_id")), lit(_ALL_TENANTS))
        views = views.withColumn("_scope", scope).drop("tenant_id")
        sweep_key = concat_ws("|", "_scope", isnull(DAYS), KEYS)
        short_views = views.where(_IS_SHORT).withColumn("_sweep", sweep_key)
        sweeps = short_views.groupBy("_sweep", "_scope", KEYS).agg(
            F.max(DAYS).alias(DAYS)
        )
        if (
            not self.usage.longest_short_limit
            or not self.usage.intervals
            and short_views.isEmpty()
        ):
            sweeps = None
        sort_values, order = self._sorting
        candidates = self._candidates(views.where(f"NOT {_IS_SHORT}"), sweeps, tenants)
        by_category = {
            category: rows.withColumns(sort_values)
            for category, rows in candidates.items()
        }
        with candidate_size_scope(self.table):
            partitions = cut_into_parts(by_category[_LARGE], [VIEW], order)
        branches = _PlanBranches(either=[NumberedViews.of(partitions, self.columns)])
        if _ORDINARY in by_category:
            unsplit = GroupPartitions(by_category[_ORDINARY], [VIEW], order)
            branches.lookups.append(NumberedViews.of(unsplit, self.columns))
        if sweeps is None:
            return branches
        sweep_rows = by_category[_SWEPT].drop(VIEW, LIMIT, TIERS, KEYS)
        top_by_age = top_n_per_group(
            sweep_rows, _SWEEP_GROUP, order, self.usage.longest_short_limit
        )
        short_views = (
            broadcast(short_views)
            if tuning.fits_broadcast(short_views)
            else short_views.hint("merge")
        )
        eligible = top_by_age.join(short_views, "_sweep").where(
            f"({_IN_INTERVAL}) AND {POSITION} < {LIMIT}"
        )
        top_by_view = top_n_per_group(
            eligible, [VIEW], order, self.usage.longest_short_limit
        )
        target_branches = branches.either if short_lookups else branches.recents
        target_branches.append(NumberedViews.of_short(top_by_view, self.columns))
        return branches

    def _candidates(
        self, long_views: DataFrame, sweeps: DataFrame | None, tenants: list | None
    ) -> dict[str, DataFrame]:
        """Materialize all long-view rows and the sample-pruned sweep rows, keyed by category."""
        row_filter = (
            lit(True) if tenants is None else column(self.table.tenant).isin(tenants)
        )
        if self.usage.intervals:
            row_filter |= is_recent(self.table, self.usage.intervals[-1], self.now)
        rows = self.table.rows.where(row_filter)
        views = long_views.withColumn("_sweep", lit(None).cast("string"))
        conditions = {}
        if sweeps is not None:
            views = views.unionByName(sweeps, allowMissingColumns=True)
            conditions[_SWEPT] = isnotnull("_sweep")
        joined = self._in_views(rows, views)
        if sweeps is not None and not tuning.is_small(rows):
            sample = rows.sample(_CUTOFF_SAMPLE, seed=0)
            if tenants is None:
                sample = self._stored_sample(sample)
                if (frequent := self._frequent_tenants(sample)) is not None:
                    conditions[_ORDINARY] = is_lookup_view() & ~column(
                        self.table.tenant
                    ).isin(frequent)
            sort_values, order = self._sorting
            sample = self._in_views(sample, sweeps)
            joined = joined.withColumns(sort_values)
            sample = sample.withColumns(sort_values)
            limit = self.usage.longest_short_limit
            joined = prune_by_sample_cutoff(joined, _SWEEP_GROUP, order, limit, sample)
        category = coalesce(
            *(when(condition, name) for name, condition in conditions.items()),
            lit(_LARGE),
        )
        required_columns = self._with_sort_inputs(self.columns)
        candidates = joined.select(
            *required_columns,
            VIEW,
            LIMIT,
            TIERS,
            KEYS,
            *_SWEEP_GROUP,
            category.alias(_PILE),
        )
        return materialize_by_label(
            candidates, "candidates", _PILE, [*conditions, _LARGE]
        )

    def _stored_sample(self, sample: DataFrame) -> DataFrame:
        timestamp_columns = [self.table.updated_at] if self.usage.intervals else []
        required_columns = self._with_sort_inputs(
            [self.table.tenant, *timestamp_columns]
        )
        return materialize(sample.select(*required_columns), "sample")

    def _frequent_tenants(self, sample: DataFrame) -> list | None:
        """List tenants estimated to exceed half the hot-group threshold, or None if too many."""
        threshold = (
            tuning.HOT_GROUP_MIN_ROWS.get(sample.sparkSession) * _CUTOFF_SAMPLE / 2
        )
        counts = sample.groupBy(column(self.table.tenant)).agg(
            expr("count(*) AS _n_sampled")
        )
        return collect_pushdown_keys(
            counts.where(col("_n_sampled") > threshold), self.table.tenant
        )

    def _with_sort_inputs(self, names: Sequence[str]) -> list[Column]:
        sort_keys = self.table.vocabulary.sort_keys
        sort_inputs = (
            sort_keys[key_name].name for _, key_name in self.usage.placed_keys
        )
        return [
            *map(column, dict.fromkeys([*names, *sort_inputs, self.table.record_id]))
        ]

    def _in_views(self, rows: DataFrame, views: DataFrame) -> DataFrame:
        """Join each row to its tenant's views and the all-tenant views, filtered by interval."""
        views = materialize_if_needed(views, "large-views")
        scopes = array(_tenant_scope(self.table.tenant_text()), lit(_ALL_TENANTS))
        scoped = rows.select(
            "*", self._age.alias("_age"), explode(scopes).alias("_scope")
        )
        scoped = scoped.where(col("_age").isNotNull() | (col("_scope") != _ALL_TENANTS))
        if tuning.fits_broadcast(views):
            joined = scoped.join(broadcast(views), "_scope")
        else:
            is_hot = col("_scope") == _ALL_TENANTS
            joined = fan_out_join(
                scoped, views, ["_scope"], self.table.record_id, is_hot
            )
        age = when(isnull(DAYS), 0).otherwise(col("_age"))
        return joined.where(_IN_INTERVAL).withColumn("_age", age)

    @cached_property
    def _age(self) -> Column:
        """The row's age bucket: the shortest requested interval containing it, in days, or null."""
        updated_at = self.table.updated_at
        intervals = self.usage.intervals
        if not intervals:
            return lit(None).cast("int")
        now = time_literal(self.now, self.table.type_of(updated_at))
        elapsed = greatest(micros_between(column(updated_at), now), lit(0))
        age_buckets = [
            intervals[bisect_left(intervals, days)] for days in range(intervals[-1] + 1)
        ]
        days = ceil_div(elapsed, MICROS_PER_DAY).cast("int")
        return when(
            column(updated_at).isNotNull(),
            get(nested_literal(age_buckets, "array<int>"), days),
        )

    @cached_property
    def _sorting(self) -> tuple[dict[str, Column], list[SortKey]]:
        """The sort columns and a single shared ordering that sorts each view by its own keys.

        There is one sort column per combination of key position, direction and data type. A view
        populates one per position. The others are null throughout the view and have no effect.
        """
        choices = defaultdict(dict)
        sort_keys = self.table.vocabulary.sort_keys
        for position, key_name in self.usage.placed_keys:
            key = sort_keys[key_name]
            choices[position, key.descending, self.table.type_of(key.name)][
                key_name
            ] = column(key.name)
        sort_values, order = {}, []
        for (position, descending, _), columns in choices.items():
            name = f"_sort_{len(sort_values)}"
            sort_values[name] = choose_by_name(get(KEYS, position), columns)
            order.append(SortKey(name, descending))
        return sort_values, [*order, SortKey(self.table.record_id)]


def _tenant_scope(tenant_id: Column) -> Column:
    """Build a per-tenant join key that cannot collide with the `_ALL_TENANTS` wildcard."""
    return concat(tenant_id, lit("."))
