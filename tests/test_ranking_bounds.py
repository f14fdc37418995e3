"""Buckets of values between ascending bounds."""

import pytest
from pyspark.sql import functions as F

from rankforge.operators.ranking import bounds_below


@pytest.mark.parametrize("buckets", [2, 3, 64, 1024])
def test_bounds_below_a_value_are_counted_in_few_steps(spark, buckets):
    bounds = sorted(float(i // 3) for i in range(buckets - 1))
    values = [None, -1.0, 0.0, 0.5, 7.0, bounds[-1], bounds[-1] + 1, float("nan")]
    rows = spark.createDataFrame([(i, v, bounds) for i, v in enumerate(values)], "i int, v double, bounds array<double>")
    plain = F.size(F.filter("bounds", lambda b: b < F.col("v")))
    found = rows.select(bounds_below("bounds", "v", buckets).alias("found"), plain.alias("plain")).collect()
    assert [r.found for r in found] == [r.plain for r in found]
