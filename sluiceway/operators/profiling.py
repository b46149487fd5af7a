"""Data profiling for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from sluiceway.operators.joins import union_all
from sluiceway.operators.shaping import create_string_df, value_counts
from sluiceway.operators.totals import summarize, summarize_salted

# The count error of a frequent-items sketch tracking k values is at most this factor times N / k.
_SKETCH_ERROR = 3.5


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact counts of null, blank, padded and distinct values."""
    value = col("raw_value")
    trimmed = trim(value)

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("row_count"))), lit(0))

    # Ensure that every column gets a row even if the table is empty.
    names_df = create_string_df(
        df.sparkSession, [[name] for name in columns], ["column_name"]
    )
    return summarize(
        union_all([value_counts(df, columns), names_df]),
        ["column_name"],
        row_count=count_where(lit(True)),
        null_count=count_where(value.isNull()),
        blank_count=count_where(trimmed == ""),
        padded_count=count_where((trimmed != "") & (trimmed != value)),
        distinct_count=count(value),
        min_length=F.min(length(value)),
        max_length=F.max(length(value)),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of roughly `share` or more.

    All values at or above `share` are returned, and none below `share / 2`. The error in
    `approx_rows` is at most `share / 4 * total_rows`. A single pass builds a fixed-size sketch per
    column, so the shuffle size does not depend on cardinality.
    """
    tolerance = share / 4
    max_items_tracked = lit(int(_SKETCH_ERROR / tolerance) + 1)
    sketches = [
        struct(
            lit(name).alias("column_name"),
            call_function(
                "approx_top_k_accumulate", col(name), max_items_tracked
            ).alias("sketch"),
        )
        for name in columns
    ]
    partial_sketches = summarize_salted(
        df, [], rows=count("*"), sketches=array(*sketches)
    )
    merged = summarize(
        partial_sketches.select(inline("sketches"), "rows"),
        ["column_name"],
        total_rows=F.sum("rows"),
        sketch=call_function("approx_top_k_combine", col("sketch"), max_items_tracked),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
    return (
        merged.select(
            "column_name", inline(top_k).alias("key_value", "approx_rows"), "total_rows"
        )
        .where("key_value IS NOT NULL")
        .where(col("approx_rows") >= (share - tolerance) * col("total_rows"))
    )
