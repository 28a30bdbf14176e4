"""One layout for figures of every kind: a row for each number."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_measures(name: str, table: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The rows of a dataset as ``(*by, dataset, position, label, measure, value)``,
    one row for each numeric column but ``rank``; null values are kept.

    ``position`` is the row's rank, in a trend its place in time order, and 1 in a
    dataset of one row.  ``label`` is the row's only text column, if it has one.
    """
    fields = [field for field in table.schema if field.name not in by]
    numbers = [f.name for f in fields if isinstance(f.dataType, T.NumericType) and f.name != "rank"]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if "rank" in table.columns:
        position = F.col("rank")
    elif "month" in table.columns:
        position = F.row_number().over(Window.partitionBy(*by).orderBy("month"))
    else:
        position = F.lit(1)
    values = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    label = F.col(texts[0]) if texts else F.lit(None).cast("string")
    # Positions first: a window beside an explode would number the exploded rows.
    placed = table.select(*by, position.cast("int").alias("position"), label.alias("label"), values.alias("values"))
    return placed.select(*by, F.lit(name).alias("dataset"), "position", "label", F.inline("values"))


def all_measures(tables: dict[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    return reduce(DataFrame.unionByName, [as_measures(name, table, by) for name, table in tables.items()])
