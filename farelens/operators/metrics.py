"""Regression metrics as one aggregation: n, R2, RMSE and MAE.

R2 is ``1 - SSE/SST`` (not the squared correlation). Pairs with a null or NaN
label or prediction are left out;
a group that has no other pairs still gets its row. R2 is null when the labels have no
variance (including a single pair); all metrics are null for no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.payload import usable_number


def regression_metrics(df: DataFrame, label: str = "price", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """One row (or one per ``by`` group): n, r2, rmse, mae."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    usable = usable_number(y) & usable_number(p)
    aggs = [
        F.count_if(usable).alias("n"),
        F.sum(F.when(usable, (y - p) * (y - p))).alias("_sse"),
        F.sum(F.when(usable, F.abs(y - p))).alias("_sae"),
        F.var_pop(F.when(usable, y)).alias("_var"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    n = F.col("n")
    sst = F.col("_var") * n
    return grouped.select(
        *(by or []),
        n,
        F.when((n > 0) & (sst > 0), 1.0 - F.col("_sse") / sst).alias("r2"),
        F.when(n > 0, F.sqrt(F.col("_sse") / n)).alias("rmse"),
        F.when(n > 0, F.col("_sae") / n).alias("mae"),
    )
