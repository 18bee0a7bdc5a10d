"""Feature vector standardization, using statistics from the training set only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import cells


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation per element of ``vector``. MLlib uses the sample standard deviation."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, width: int) -> Scaler:
        exploded_df = train_df.select(
            F.posexplode_outer("vector").alias("place", "value")
        )
        means, stddevs = [0.0] * width, [0.0] * width
        for index, mean, stddev in (
            exploded_df.groupBy("place")
            .agg(F.avg("value"), F.stddev_pop("value"))
            .collect()
        ):
            means[index], stddevs[index] = mean, stddev
        return cls(means, stddevs)

    @property
    def varying_features(self) -> int:
        return sum(stddev > 0 for stddev in self.deviations)

    def transform(self, flows: DataFrame) -> DataFrame:
        """Standardize ``vector``. Constant features are centred but not scaled."""
        scaled_exprs = (
            f"(vector[{index}] - {cells.double_literal(mean)}) / {cells.double_literal(stddev or 1.0)}"
            for index, (mean, stddev) in enumerate(
                zip(self.means, self.deviations, strict=True)
            )
        )
        return flows.withColumn("vector", F.expr(cells.array_expr(scaled_exprs)))
