"""Ridge models of zone revenue for many groups at once.

A group's model follows from the means and covariances of its rows alone. Those are ordinary aggregates, so all groups are fitted
in one pass, whatever their number; only the small systems of equations are solved in Python, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gapmap.operators.models import DEMAND_FEATURES, LABEL


def fit_groups(rows: DataFrame, by: Sequence[str], features: Sequence[str] = DEMAND_FEATURES, label: str = LABEL,
               penalty: float = 0.1) -> DataFrame:
    """One row for each group of ``by``: ``intercept`` and ``weights``, one for each feature.

    The penalty applies to standardised features and label, as in the ridge model of a single city. A feature that is constant in a
    group has weight 0; with a constant label all weights are 0. Numbers must not be null.
    """
    n, names = len(features), [*features, label]
    means = F.array(*(F.avg(x) for x in names)).alias("means")
    spreads = F.array(*(F.covar_pop(x, y) for x in names for y in names)).alias("spreads")
    moments = rows.groupBy(*by).agg(means, spreads)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            spread = np.stack(batch["spreads"]).reshape(-1, n + 1, n + 1)
            mean, noise = np.stack(batch["means"]), np.sqrt(spread[:, n, n])
            scale = np.sqrt(np.diagonal(spread[:, :n, :n], axis1=1, axis2=2))
            used = (scale > 0) & (noise > 0)[:, None]
            safe = np.where(used, scale, 1)
            both = used[:, :, None] & used[:, None, :]
            system = np.where(both, spread[:, :n, :n] / safe[:, :, None] / safe[:, None, :], 0)
            system += np.eye(n) * np.where(used, penalty / np.where(noise > 0, noise, 1)[:, None], 1)[:, None, :]
            weights = np.linalg.solve(system, np.where(used, spread[:, :n, n] / safe, 0)[:, :, None])[:, :, 0] / safe
            batch["intercept"], batch["weights"] = mean[:, n] - (mean[:, :n] * weights).sum(axis=1), list(weights)
            yield batch.drop(columns=["means", "spreads"])

    schema = StructType([*(moments.schema[x] for x in by), StructField("intercept", DoubleType()), StructField("weights", ArrayType(DoubleType()))])
    return moments.mapInPandas(solve, schema)


def predicted(features: Sequence[str] = DEMAND_FEATURES) -> Column:
    """The prediction for a row that carries its group's ``intercept`` and ``weights``."""
    out = F.col("intercept")
    for i, name in enumerate(features):
        out = out + F.col("weights")[i] * F.col(name)
    return out


def hold_out(rows: DataFrame, zone: str = "zone_id") -> DataFrame:
    """``rows`` with ``holdout_prediction``, by a model fitted to all other zones.

    There is one row for each zone of a map, some dozens, so each zone can meet all others. A single zone has no others and drops out.
    """
    others = rows.select(F.col(zone).alias("_other"), *DEMAND_FEATURES, LABEL)
    models = fit_groups(rows.select(zone).join(others, F.col(zone) != F.col("_other")), [zone])
    return rows.join(models, zone).withColumn("holdout_prediction", predicted()).drop("intercept", "weights")
