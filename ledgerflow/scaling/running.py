"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, so hot groups are split into consecutive
blocks. Each block is aggregated with its own window, then combined with the carry-over from the
preceding blocks. Other groups are not split and need only a regular window. Hot rows are
materialized so that their upstream plan is not recomputed for the per-block aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerflow.scaling.hot_keys import (
    SAMPLE_SEED,
    HotKeys,
    find_hot_keys,
    sample_fraction,
)
from ledgerflow.scaling.joins import join_null_safe
from ledgerflow.scaling.scratch import materialize

BLOCK = "_block"
IS_HOT = "_is_hot"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that ignores nulls and can be merged across consecutive blocks."""

    value: Column
    over_window: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_block=lambda column, sort_key: F.sum(column),
        combine=lambda carry, current: coalesce(carry + current, carry, current),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        over_window=F.max,
        over_block=lambda column, sort_key: F.max(column),
        combine=greatest,
    )


def running_last(value: Column) -> RunningAggregate:
    """Track the last non-null value. Wrap ``value`` in a struct to carry nulls forward too."""
    return RunningAggregate(
        value,
        over_window=lambda column: last(column, ignorenulls=True),
        over_block=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=lambda carry, current: coalesce(current, carry),
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within a group. Block boundaries are sampled from ``layout``, which
    can be the input itself or a cheaper DataFrame with the same keys, such as its source.
    """

    def __init__(
        self, layout: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order_by)
        self.hot = find_hot_keys(layout, keys)
        self._block = self._block_number(layout, self.hot) if self.hot else None

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over the preceding rows of the group (null for the first row).

        The result may include helper columns that let a later call read the materialized hot rows
        without scanning the rest. Callers should select the columns they need at the end.
        """
        return self._accumulate(df, aggregates, last_row=-1)

    def through(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Like :meth:`before`, but include the current row."""
        return self._accumulate(df, aggregates, last_row=Window.currentRow)

    def _accumulate(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> DataFrame:
        def apply_window(input_df: DataFrame, partition_cols: list[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            window = window.rowsBetween(Window.unboundedPreceding, last_row)
            return input_df.withColumns(
                {
                    name: agg.over_window(agg.value).over(window)
                    for name, agg in aggregates.items()
                }
            )

        if self._block is None:
            return apply_window(df, self.keys)

        # The flag is a literal in each union branch, so filtering on it prunes the other branch.
        is_hot = col(IS_HOT) if IS_HOT in df.columns else self.hot.holds(self.keys)
        regular_df = apply_window(df.filter(~is_hot), self.keys)
        regular_df = regular_df.withColumns({IS_HOT: lit(False), BLOCK: lit(0)})
        hot_df = materialize(
            df.filter(is_hot).withColumn(BLOCK, self._block), "hot-groups"
        ).rows
        block_keys = [*self.keys, BLOCK]
        partial_df = apply_window(hot_df, block_keys)
        combined_cols = {
            name: agg.combine(col(_carry_column_name(name)), col(name)).cast(
                partial_df.schema[name].dataType
            )
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: one row per hot key and block, both bounded by MAX_BLOCKS.
        carry_df = broadcast(self._carries(hot_df, aggregates))
        joined_df = join_null_safe(
            partial_df, carry_df, block_keys, "left"
        ).withColumns(combined_cols)
        return regular_df.union(
            joined_df.withColumn(IS_HOT, lit(True)).select(*regular_df.columns)
        )

    def _carries(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each block of a hot key, aggregate all of that key's preceding blocks."""
        sort_key = struct(*self.order)
        preceding_blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
        preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
        block_aggs = [
            agg.over_block(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_cols = [
            agg.over_window(col(name))
            .over(preceding_blocks)
            .alias(_carry_column_name(name))
            for name, agg in aggregates.items()
        ]
        return (
            df.groupBy(*self.keys, BLOCK)
            .agg(*block_aggs)
            .select(*self.keys, BLOCK, *carry_cols)
        )

    def _block_number(self, layout: DataFrame, hot_keys: HotKeys) -> Column:
        """Return a block number that is non-decreasing in each hot group's sort order.

        Boundaries are embedded in the plan as literals, so a recomputed row gets the same block.
        """
        sort_key = struct(xxhash64(*self.keys).alias("_key"), *self.order)
        fraction = sample_fraction(hot_keys.block_rows)
        stride = round(hot_keys.block_rows * fraction)
        sort_keys_df = layout.filter(hot_keys.holds(self.keys)).select(
            sort_key.alias("position")
        )
        sorted_sample = sort_array(collect_list("position"))
        num_boundaries, boundaries_json = (
            sort_keys_df.sample(fraction, SAMPLE_SEED)
            .agg(
                F.filter(sorted_sample, lambda _, index: index % stride == 0).alias(
                    "cuts"
                )
            )
            .select(F.size("cuts"), to_json("cuts"))
            .first()
        )
        boundaries = from_json(
            lit(boundaries_json), ArrayType(sort_keys_df.schema["position"].dataType)
        )
        return _bisect_right(boundaries, num_boundaries, sort_key)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _bisect_right(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value`` using binary search."""
    steps = [1 << bit for bit in range(size.bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(sorted_values, index + step) <= value
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
