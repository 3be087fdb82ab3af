"""Row numbers, running totals and lag-style windows that never move a whole table or hot key into one task.

Rows are range-partitioned, and each partition is processed independently using a summary of the preceding ones.
Range boundaries are sampled, so the result is checkpointed: a retried task must see the same partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from attrlens.functions.records import nested_literal
from attrlens.session import checkpoint_df

# Up to this many rows, each task can keep its local top K and a single task can merge the results.
MAX_TOP_K_ROWS = 1000
_SLICE, _PLACE = "_slice", "_place"


def number_rows(
    df: DataFrame, order: Sequence[str], row_number_col: str, total: str | None = None
) -> DataFrame:
    """Sort the rows and add a 1-based row number. `total` names an optional column for the total row count."""
    return number_partitioned_rows(
        _range_partition(df, order), col(_SLICE), col(_PLACE), row_number_col, total
    )


def number_partitioned_rows(
    df: DataFrame,
    partition_id: Column,
    position: Column,
    row_number_col: str,
    total: str | None = None,
) -> DataFrame:
    """Like `number_rows`, for already partitioned rows. `position` must be consecutive within each partition."""
    partitioned = df.withColumns({_SLICE: partition_id, _PLACE: position})
    summaries = sorted(
        partitioned.groupBy(_SLICE)
        .agg(count("*").alias("size"), F.min(_PLACE).alias("first"))
        .collect()
    )
    cumulative_counts = list(
        accumulate((summary.size for summary in summaries), initial=0)
    )
    offsets = {
        summary[_SLICE]: n_before + 1 - summary.first
        for summary, n_before in zip(summaries, cumulative_counts)
    }
    numbered = partitioned.withColumn(
        row_number_col, col(_PLACE) + _lookup_by_partition(offsets)
    ).drop(_SLICE, _PLACE)
    return (
        numbered.withColumn(total, lit(cumulative_counts[-1]).cast("bigint"))
        if total
        else numbered
    )


def sorts_after(
    order: Sequence[str], values: Sequence, or_equals: bool = False
) -> Column:
    """Build a predicate for rows that sort after `values`. Unlike a struct comparison, it is pushed down to Parquet."""
    column, value = col(order[0]), lit(values[0])
    if len(order) == 1:
        return column >= value if or_equals else column > value
    return (column >= value) & (
        (column > value) | sorts_after(order[1:], values[1:], or_equals)
    )


def paginate_rows(
    df: DataFrame,
    order: Sequence[str],
    row_number_col: str,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return up to `limit` rows after skipping `offset`, numbered from 1."""
    if offset + limit > MAX_TOP_K_ROWS:
        numbered = number_rows(df, order, row_number_col).withColumn(
            row_number_col, col(row_number_col) - offset
        )
        return numbered.filter(col(row_number_col).between(1, limit))
    row = struct(*order, *(name for name in df.columns if name not in order))
    page = (
        df.orderBy(*order)
        .offset(offset)
        .limit(limit)
        .agg(sort_array(collect_list(row)).alias("page"))
    )
    exploded = page.select(posexplode("page").alias(_PLACE, "row"))
    return exploded.select(
        *(f"row.{name}" for name in df.columns),
        (col(_PLACE) + 1).cast("bigint").alias(row_number_col),
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str], **source_cols: str
) -> DataFrame:
    """Add cumulative sums that include the current row. Each keyword maps an output column to an integer source column."""
    partitioned = _range_partition(df, order)
    sums = (F.sum(source).alias(name) for name, source in source_cols.items())
    summaries = sorted(partitioned.groupBy(_SLICE).agg(*sums).collect())
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, source in source_cols.items():
        prefix_sums = accumulate((summary[name] for summary in summaries), initial=0)
        offsets = {
            summary[_SLICE]: value for summary, value in zip(summaries, prefix_sums)
        }
        totals[name] = F.sum(source).over(running_window) + _lookup_by_partition(
            offsets
        )
    return partitioned.withColumns(totals).drop(_SLICE, _PLACE)


def with_preceding_max(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    output_col: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows with the same key, or null for a key's first row.

    If the value is a struct that starts with the order columns, this is equivalent to `lag`. Keys that
    match `is_hot_key` are range-partitioned; the others are small enough for a regular window.
    """

    def preceding_max(
        source: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.max(source).over(
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if is_hot_key is None:
        return df.withColumn(output_col, preceding_max(value, [key], order))
    # `_part` identifies a (key, partition) pair. There is at most one per partition plus one per hot key.
    partitioned = _range_partition(df.filter(is_hot_key), [key, *order]).withColumn(
        "_part", struct(key, _SLICE)
    )
    summaries = partitioned.groupBy("_part").agg(F.max(value).alias("_greatest"))
    prefix_maxima = summaries.select(
        "_part",
        preceding_max("_greatest", [f"_part.{key}"], [f"_part.{_SLICE}"]).alias(
            output_col
        ),
    )
    hot_rows = partitioned.join(broadcast(prefix_maxima), "_part")
    hot_rows = hot_rows.withColumn(
        output_col, greatest(output_col, preceding_max(value, [key, _SLICE], [_PLACE]))
    )
    other_rows = with_preceding_max(
        df.filter(~is_hot_key), key, order, value, output_col, None
    )
    return other_rows.unionByName(hot_rows.drop("_part", _SLICE, _PLACE))


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_df(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    return nested_literal(
        [values.get(i, 0) for i in range(max(values, default=0) + 1)], "array<bigint>"
    )[col(_SLICE)]
