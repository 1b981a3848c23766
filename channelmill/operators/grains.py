"""Subtotals over two dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_cube(
    df: DataFrame, dimensions: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by both dimensions, by each dimension alone, and overall in a single pass.

    `dimensions` maps a label to a non-null string column. `grain` concatenates the labels of the dimensions a row
    is grouped by, or is `total` for the grand total. Rolled-up dimensions are set to `(all)`.
    """
    grain_label = F.concat_ws(
        "_",
        *(
            F.when(F.col(column).isNotNull(), label)
            for label, column in dimensions.items()
        ),
    )
    return (
        df.cube(*dimensions.values())
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            F.when(grain_label == "", "total").otherwise(grain_label).alias("grain"),
            *(
                F.coalesce(column, F.lit("(all)")).alias(column)
                for column in dimensions.values()
            ),
            *measures,
        )
    )
