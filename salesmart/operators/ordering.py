"""Exact ordered window functions for partitions of any size, up to the whole table.

A standard window sorts each partition in a single task. This module first range-partitions the rows into
slices of roughly equal size. The window runs within each slice, and one summary row per slice carries forward
the result of preceding slices. Boundaries are sampled, which affects load balancing but never the results.

Ordering is ascending with nulls first, and sort keys should have no ties. The input is scanned more than
once, so materialize it if it is expensive to compute.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.lookup import Lookup, key_hash_in
from salesmart.scratch import materialize

ROWS_PER_SLICE = 5_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 50_000
SAMPLED_ROWS_PER_SLICE = 20

_SLICE = "_slice"
_GROUP = "_group"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SortColumns = Sequence[Column | str]


class RunningTotal(NamedTuple):
    """A cumulative sum of ``value`` through the current row, further partitioned by the ``within`` columns."""

    name: str
    value: Column
    within: tuple[str, ...] = ()


def nulls_last(column: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [F.col(column).isNull(), F.col(column)]


def with_running_totals(
    rows: DataFrame,
    totals: Sequence[RunningTotal],
    order_by: SortColumns,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals within each partition, shuffling the rows only once. Nulls are treated as 0."""
    slices = _SliceBoundaries(rows, order_by, partition_by)
    result = slices.all_rows()
    for total in sorted(totals, key=lambda total: len(total.within)):
        cumulative_window = slices.window(*total.within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = result.withColumn(
            total.name, F.sum(F.coalesce(total.value, F.lit(0))).over(cumulative_window)
        )
    subgroup_columns = sorted({column for total in totals for column in total.within})
    sum_exprs = (F.sum(total.value).alias(total.name) for total in totals)
    slice_totals = (
        slices.cut_rows()
        .groupBy(*partition_by, *subgroup_columns, _SLICE)
        .agg(*sum_exprs)
    )
    slice_totals = materialize(slice_totals) if subgroup_columns else slice_totals
    for within in dict.fromkeys(total.within for total in totals):
        total_names = [total.name for total in totals if total.within == within]
        result = _add_slice_offsets(
            result, slice_totals, total_names, partition_by, within
        )
    return result.select(*rows.columns, *(total.name for total in totals))


def with_row_number(
    rows: DataFrame,
    output_column: str,
    order_by: SortColumns,
    partition_by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each partition, starting at ``after + 1``."""
    numbered = with_running_totals(
        rows, [RunningTotal(output_column, F.lit(1))], order_by, partition_by
    )
    return numbered.withColumn(output_column, F.col(output_column) + after)


def with_lag(
    rows: DataFrame,
    output_column: str,
    column: str,
    order_by: SortColumns,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add the previous row's value of ``column``, or null for the first row of a partition."""
    slices = _SliceBoundaries(rows, order_by, partition_by)
    group_key = _group_key(partition_by)
    last_values = (
        slices.cut_rows()
        .groupBy(group_key, _SLICE)
        .agg(F.max_by(column, _sort_key(order_by)).alias("_last"))
    )
    previous_slice_values = last_values.select(
        _GROUP, _SLICE, F.lag("_last").over(_ordered_slice_window()).alias("_carried")
    )
    lag_value = F.when(F.col("_before").isNull(), F.col("_carried")).otherwise(
        F.col("_before")[column]
    )
    return (
        slices.all_rows()
        .withColumn("_before", F.lag(F.struct(column)).over(slices.window()))
        .select("*", group_key)
        .join(F.broadcast(previous_slice_values), [_GROUP, _SLICE], "left")
        .select(*rows.columns, lag_value.alias(output_column))
    )


def get_first_n_rows(rows: DataFrame, n: int, order_by: SortColumns) -> DataFrame:
    """Return the first ``n`` rows when ``n`` is too large for ``limit``. Sorts only the slice containing the cutoff."""
    slices = _SliceBoundaries(rows, order_by, ())
    remaining = n
    for slice_id, slice_size in sorted(
        slices.all_rows().groupBy(_SLICE).count().collect()
    ):
        if remaining < slice_size:
            last_slice = slices.rows_in(slice_id).withColumn(
                "_place", F.row_number().over(slices.window())
            )
            return slices.rows_before(slice_id).unionByName(
                last_slice.filter(F.col("_place") <= remaining).select(*rows.columns)
            )
        remaining -= slice_size
    return rows


class _SliceBoundaries:
    """Range boundaries ordered by ``partition_by``, then ``order_by``. Each boundary starts a new slice."""

    def __init__(
        self, rows: DataFrame, order_by: SortColumns, partition_by: Sequence[str]
    ):
        self.rows = rows
        self.order_by = order_by
        self.partition_by = partition_by
        sort_key = _sort_key([*partition_by, *order_by])
        partition_hash = F.xxhash64(*partition_by) if partition_by else F.lit(0)
        keys = rows.select(sort_key.alias("key"), partition_hash.alias("partition"))
        key_type = keys.schema["key"].dataType.simpleString()
        boundaries = _sample_slice_boundaries(keys)
        boundary_keys_json, boundary_partitions = boundaries.select(
            F.to_json("cuts.key", _MICROSECOND_TIMESTAMP_OPTIONS), "cuts.partition"
        ).first()
        self._key = sort_key.cast(key_type)
        self._cuts = F.sort_array(
            F.from_json(
                F.lit(boundary_keys_json),
                f"array<{key_type}>",
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        )
        self._cut_count = len(boundary_partitions)
        self._is_cut = (
            key_hash_in(partition_by, boundary_partitions)
            if partition_by
            else F.lit(True)
        )

    def window(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self.partition_by, _SLICE, *within).orderBy(
            *self.order_by
        )

    def all_rows(self) -> DataFrame:
        return self._numbered(self.rows)

    def cut_rows(self) -> DataFrame:
        """Return the rows of partitions that contain a boundary. Each slice overlaps at most two such partitions."""
        return self._numbered(self.rows.filter(self._is_cut))

    def rows_before(self, slice_id: int) -> DataFrame:
        return self.rows.filter(~self._reaches(slice_id))

    def rows_in(self, slice_id: int) -> DataFrame:
        return self._numbered(
            self.rows.filter(self._reaches(slice_id) & ~self._reaches(slice_id + 1))
        )

    def _reaches(self, slice_id: int) -> Column:
        """Return a predicate matching rows in the given slice or a later one."""
        return F.coalesce(
            F.get(self._cuts, slice_id - 1) <= self._key, F.lit(slice_id == 0)
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add the slice id by binary search over the boundaries, using one projection per step to preserve codegen."""
        rows = rows.withColumns(
            {"_key": F.when(self._is_cut, self._key), _SLICE: F.lit(0)}
        )
        for bit in reversed(range(self._cut_count.bit_length())):
            reaches_boundary = F.get(
                self._cuts, F.col(_SLICE) + (2**bit - 1)
            ) <= F.col("_key")
            rows = rows.withColumn(
                _SLICE, F.col(_SLICE) + F.when(reaches_boundary, 2**bit).otherwise(0)
            )
        return rows.drop("_key")


def _sample_slice_boundaries(keys: DataFrame) -> DataFrame:
    """Return one row whose ``cuts`` array holds evenly spaced sampled keys. ``MAX_SLICES`` bounds the sample size."""
    row_count = keys.count()
    num_cores = keys.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        MAX_SLICES,
        max(SLICES_PER_CORE * num_cores, math.ceil(row_count / ROWS_PER_SLICE)),
    )
    sample = keys.sample(
        min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(row_count, 1)), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct(*keys.columns)))
    return sample.agg(
        F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_SLICE == 0
        ).alias("cuts")
    )


def _add_slice_offsets(
    rows: DataFrame,
    slice_totals: DataFrame,
    total_names: Sequence[str],
    partition_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Offset the running totals, which restart in each slice, by the totals of all preceding slices."""
    group_key = _group_key([*partition_by, *within])
    preceding_window = _ordered_slice_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        slice_totals.select(group_key, _SLICE, *total_names)
        .repartition(_GROUP)
        .groupBy(_GROUP, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in total_names))
        .select(
            _GROUP,
            _SLICE,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in total_names
            ),
        )
    )
    keyed = rows.select("*", group_key)
    # The slice count bounds the size of the offsets table, so it is safe to broadcast unless there are subgroups.
    if within:
        joined = Lookup(materialize(offsets), _GROUP, _SLICE).attach(keyed)
    else:
        joined = keyed.join(F.broadcast(offsets), [_GROUP, _SLICE], "left")
    adjusted_totals = {
        name: (F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))).cast(
            rows.schema[name].dataType
        )
        for name in total_names
    }
    return joined.withColumns(adjusted_totals).select(*rows.columns)


def _sort_key(columns: SortColumns) -> Column:
    fields = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )


def _group_key(columns: Sequence[str]) -> Column:
    """Combine the columns into a struct for null-safe joins. With no columns, all slices form one group."""
    return (F.struct(*columns) if columns else F.col(_SLICE) >= 0).alias(_GROUP)


def _ordered_slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)
