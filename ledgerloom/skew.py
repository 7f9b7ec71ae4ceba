"""Skew-aware window functions and joins that stay parallel when one key holds a large share of the rows.

A window partitioned by account sends a whole account to one task, and so does a join against a table that was
aggregated by account, which adaptive query execution (AQE) cannot split. `SkewAwareGroups` detects the hot keys first.
Non-skewed keys use a regular window or join. Hot keys are range-partitioned, and only one aggregate per range is
exchanged between tasks. Both paths give the same results, and the second is omitted from the plan if no key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.session import materialize, task_count

MAX_GROUP_ROWS_SETTING = "spark.ledgerloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# AQE sizes tasks by compressed bytes, but chained windows hold several uncompressed copies of each row.
ROWS_PER_TASK_SETTING = "spark.ledgerloom.windowRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# By default, Spark assigns a task at most 32 files however small they are, so at most twice the target row count.
_FILES_PER_TASK = 16

# Bounds every broadcast in this module. A key outside the largest 10,000 holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Expected sample size for a group at the row limit. The size estimates affect only the plan, never the results.
_SAMPLES_PER_GROUP = 100

_RANGE_KEY = ("_group", "_range")

SortOrder = Sequence[Column | str]


def max_group_rows(df: DataFrame) -> int:
    """Return the configured maximum size of a group that a single task may process."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def rows_per_task(df: DataFrame) -> int:
    """Return the configured target number of rows for one task to sort."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def materialize_in_small_files(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, for data that compresses so well that a normal input split would hold many millions of rows.

    A task that feeds a shuffle of over 200 partitions keeps all its rows in memory, uncompressed, until it finishes.
    """
    return materialize(
        df, label, rows_per_file=max(1, rows_per_task(df) // _FILES_PER_TASK)
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by `keys`, split into non-skewed groups (`light`) and hot-key groups (`heavy`), if there are any.

    `light_tasks` and `heavy_tasks` are the task counts that windows over each side need, based on its row count.
    """

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    is_hot: Column | None = None
    light_tasks: int = 0
    heavy_tasks: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, limit: int | None = None, weight: int = 1
    ) -> SkewAwareGroups:
        """Estimate group sizes and split off the hot keys. Triggers one job, which reads only the key columns.

        Each row counts as `weight` rows when sizing tasks, to allow for rows that are exploded between windows.
        """
        limit = limit or max_group_rows(df)
        fraction = min(1.0, _SAMPLES_PER_GROUP / limit)
        hash_expr = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
        counts = (
            df.selectExpr(f"{hash_expr} AS digest")
            .sample(fraction, seed=0)
            .rollup("digest")
            .count()
            .filter(F.col("count") > limit * fraction)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        # The row with a null digest is the rollup's grand total.
        hot_keys = [row for row in counts if row.digest is not None]
        n_total = max((row["count"] for row in counts), default=0)
        n_hot = sum(row["count"] for row in hot_keys)
        per_task = fraction * rows_per_task(df)
        light_tasks = int((n_total - n_hot) * weight / per_task)
        heavy_tasks = int(n_hot * weight / per_task)
        if not hot_keys:
            return cls(keys, df, light_tasks=light_tasks)
        is_hot = F.expr(
            "{} IN ({})".format(
                hash_expr, ", ".join(f"{row.digest}L" for row in hot_keys)
            )
        )
        return cls(
            keys,
            df.filter(~is_hot),
            df.filter(is_hot),
            is_hot,
            light_tasks,
            heavy_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of both sides, including any columns added so far."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply a per-group transformation: a filter, a projection, or an aggregation by a superset of the keys."""
        return replace(self._route(transform, transform), light_tasks=self.light_tasks)

    def attach(self, lookup_df: DataFrame, how: str = "left") -> SkewAwareGroups:
        """Join a lookup table that has at most one row per key. Only its rows for hot keys are broadcast."""

        def broadcast_join(df: DataFrame) -> DataFrame:
            key_casts = {
                key: F.col(key).cast(df.schema[key].dataType) for key in self.keys
            }
            return df.join(
                _materialize_for_broadcast(
                    lookup_df.withColumns(key_casts).filter(self.is_hot)
                ),
                list(self.keys),
                how,
            )

        return self._route(
            lambda df: df.join(lookup_df, list(self.keys), how), broadcast_join
        )

    def overall(self, *subkeys: str, **aggregates: Column) -> SkewAwareGroups:
        """Add fixed-size aggregates to every row, computed over its group or the subgroup defined by `subkeys`."""
        keys = (*self.keys, *subkeys)

        def aggregate_by_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: expr.over(Window.partitionBy(*keys))
                    for name, expr in aggregates.items()
                }
            )

        def aggregate_and_broadcast(df: DataFrame) -> DataFrame:
            keyed_df = self._tagged(df)
            agg_df = keyed_df.groupBy("_group").agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return keyed_df.join(_materialize_for_broadcast(agg_df), "_group").drop(
                "_group"
            )

        def aggregate_by_subkeys(df: DataFrame) -> DataFrame:
            return materialize(
                SkewAwareGroups.of(materialize(df, "hot-rows"), *keys)
                .overall(**aggregates)
                .rows,
                "hot-rows",
            )

        return self._spread()._route(
            aggregate_by_window,
            aggregate_by_subkeys if subkeys else aggregate_and_broadcast,
        )

    def running(
        self,
        order_by: SortOrder,
        *,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        inclusive: bool = True,
    ) -> SkewAwareGroups:
        """Add running sums and maxima within each group. `order_by` must break any ties that affect the result.

        If `inclusive` is false, the current row is excluded. Both aggregates are null until the first non-null value.
        """
        measures = {name: (F.sum, expr) for name, expr in (sums or {}).items()}
        measures |= {name: (F.max, expr) for name, expr in (maxima or {}).items()}

        def accumulate(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*order_by)
            frame = window.rowsBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            return df.withColumns(
                {name: agg(expr).over(frame) for name, (agg, expr) in measures.items()}
            )

        def accumulate_by_range(df: DataFrame) -> DataFrame:
            ranged_df = self._cut_into_ranges(df, order_by)
            carry_cols = (
                agg(agg(expr)).over(_preceding_ranges_window()).alias(name)
                for name, (agg, expr) in measures.items()
            )
            carry_df = ranged_df.groupBy(*_RANGE_KEY).agg(
                F.struct(*carry_cols).alias("_carry")
            )
            partitioned_df = ranged_df.repartitionById(self._range_count(), "_range")
            partial_df = accumulate(partitioned_df, *_RANGE_KEY).join(
                _materialize_for_broadcast(carry_df), list(_RANGE_KEY)
            )
            merged_cols = {
                name: F.greatest(name, F.col("_carry")[name]) for name in maxima or {}
            }
            for name in sums or {}:
                range_sum = F.col(name)
                carry = F.col("_carry")[name]
                merged_cols[name] = F.coalesce(
                    range_sum + carry, range_sum, carry
                ).cast(partial_df.schema[name].dataType)
            return partial_df.withColumns(merged_cols).drop(
                *_RANGE_KEY, "_place", "_carry"
            )

        return self._spread()._route(
            lambda df: accumulate(df, *self.keys), accumulate_by_range
        )

    def numbered(self, order_by: SortOrder, output_col: str) -> SkewAwareGroups:
        """Add a 1-based row number within each group."""
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order_by))
            .cast("bigint")
        )

        def number_by_range(df: DataFrame) -> DataFrame:
            ranged_df = self._cut_into_ranges(df, order_by)
            rows_before = F.coalesce(
                F.sum(F.count("*")).over(_preceding_ranges_window()), F.lit(0)
            )
            offsets_df = ranged_df.groupBy(*_RANGE_KEY).agg(
                (rows_before + 1 - F.min("_place")).alias("_shift")
            )
            joined_df = ranged_df.join(
                _materialize_for_broadcast(offsets_df), list(_RANGE_KEY)
            )
            return joined_df.withColumn(
                output_col, F.col("_place") + F.col("_shift")
            ).drop(*_RANGE_KEY, "_place", "_shift")

        # Skip `_spread`: repartitioning would stop Spark from pushing a row-number filter below the shuffle.
        return self._route(
            lambda df: df.withColumn(output_col, row_number), number_by_range
        )

    def _spread(self) -> SkewAwareGroups:
        """Repartition the non-skewed groups by key if their row count needs more tasks than there are cores."""
        if self.light_tasks <= self.light.sparkSession.sparkContext.defaultParallelism:
            return self
        return replace(self, light=self.light.repartition(self.light_tasks, *self.keys))

    def _route(
        self,
        light_fn: Callable[[DataFrame], DataFrame],
        heavy_fn: Callable[[DataFrame], DataFrame],
    ) -> SkewAwareGroups:
        """Transform each side. Resets `light_tasks` so later steps reuse the partitioning instead of reshuffling."""
        heavy_df = None if self.heavy is None else heavy_fn(self.heavy)
        return replace(self, light=light_fn(self.light), heavy=heavy_df, light_tasks=0)

    def _tagged(self, df: DataFrame) -> DataFrame:
        """Add the keys as a `_group` struct, which serves as a null-safe join key."""
        return df.withColumn("_group", F.struct(*self.keys))

    def _cut_into_ranges(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Range-partition the rows, adding the partition ID `_range` and `_place`, a consecutive index within it."""
        sort_key = (*self.keys, *order_by)
        ranged_df = df.repartitionByRange(
            self._range_count(), *sort_key
        ).sortWithinPartitions(*sort_key)
        indexed_df = ranged_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        # Spark resamples the range bounds on each evaluation, so materialize the assignment before it is used twice.
        return self._tagged(materialize(indexed_df, "ranges"))

    def _range_count(self) -> int:
        spark = self.light.sparkSession
        return max(
            task_count(spark), spark.sparkContext.defaultParallelism, self.heavy_tasks
        )


def _preceding_ranges_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _materialize_for_broadcast(summary_df: DataFrame) -> DataFrame:
    """Materialize a table with one row per hot key or range to avoid recomputing it, and add a broadcast hint."""
    return F.broadcast(materialize(summary_df, "hot-keys"))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, without shuffling a hot key to a single task."""
    return SkewAwareGroups.of(df, *keys).attach(lookup_df, how).rows


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, min_tasks: int
) -> DataFrame:
    """Add a 1-based row number, sorting in at least `min_tasks` ranges. Even a few wide rows can overload one task."""
    keyed_df = df.withColumn("_all", F.lit(0))
    single_group = SkewAwareGroups(
        ("_all",),
        light=keyed_df.limit(0),
        heavy=keyed_df,
        is_hot=F.lit(True),
        heavy_tasks=min_tasks,
    )
    return single_group.numbered(order_by, output_col).heavy.drop("_all")


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, min_block_size: int = 1_000
) -> DataFrame:
    """Repeat each row `count` times with a 0-based index. Large counts are distributed across tasks in blocks."""
    total = F.col("_total")
    start = F.col("_start")
    step = F.col("_step")
    return (
        df.withColumn("_total", count.cast("bigint"))
        .filter(total > 0)
        .withColumn("_step", F.greatest(F.lit(min_block_size), F.ceil(F.sqrt(total))))
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), step)),
        )
        .repartition(task_count(df.sparkSession))
        .withColumn(
            index_col, F.explode(F.sequence(start, F.least(start + step, total) - 1))
        )
        .drop("_total", "_start", "_step")
    )
