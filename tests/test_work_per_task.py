"""Work that must not grow with the table or be repeated, on made-up rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rankforge.operators import features as feat
from rankforge.operators import predictions as P
from rankforge.operators import stacking
from rankforge.plans.preparation import write_feature_set


def predictions(spark, rows):
    made = spark.range(rows).select(
        F.lit("m").alias("member"), F.lit("cv").alias("stage"), F.lit(0).alias("rep"), F.lit(0).alias("fold"),
        (F.col("id") % (rows // 2)).alias("uid"), F.col("id").cast("double").alias("pred"), F.lit(datetime(2016, 3, 1)).alias("written_at"),
    )
    return spark.createDataFrame(made.collect(), made.schema)  # columns without a constant, as in a stored table


def test_longer_tables_give_more_tasks(spark):
    spread = P.spread_by_key(predictions(spark, 2000), task_rows=50)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert spread.rdd.getNumPartitions() == 41 and max(r["count"] for r in sizes) < 150
    assert spread.select("uid", F.spark_partition_id()).distinct().count() == 1000


def test_current_rows_are_grouped_after_the_shuffle_only(spark, capsys):
    current = P.scored(predictions(spark, 100))
    current.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted(r.pred for r in current.collect()) == [float(i) for i in range(50, 100)]


def test_scores_to_stack_are_dealt_out_to_the_given_tasks(spark):
    rows = [(stage, member, uid, float(uid * (member == "b") + uid % 7)) for stage in ("cv", "test") for member in "ab" for uid in range(300)]
    current = spark.createDataFrame(rows, "stage string, member string, uid long, pred double")
    labels = spark.createDataFrame([(uid, uid % 2) for uid in range(200)], "uid long, y int")
    scores = stacking.member_scores(current, labels, 23).checkpoint()
    members, wide = stacking.standardized_members(scores, 29)
    assert scores.rdd.getNumPartitions() == 23 and wide.rdd.getNumPartitions() == 29
    assert members == ["a", "b"] and wide.groupBy("stage").count().orderBy("stage").collect() == [("cv", 200), ("test", 300)]


def test_gaps_are_filled_and_scaled_by_split(spark):
    data = [("a", 1, [1.0, None, 5.0, None]), ("a", 2, [3.0, 4.0, 5.0, None]), ("a", 3, [None, 8.0, 5.0, None]), ("b", 1, [7.0, None, None, 2.0])]
    rows = feat.fill_and_scale(spark.createDataFrame(data, "split string, uid long, values array<double>")).collect()
    found = {(r["split"], r["uid"]): r for r in rows}
    assert found["a", 1]["values"] == [1.0, 6.0, 5.0, None] and found["a", 1]["dense"] == [1.0, 6.0, 5.0, 0.0]
    assert found["a", 3]["values"] == [2.0, 8.0, 5.0, None] and found["b", 1]["values"] == [7.0, None, None, 2.0]
    # The spread is that of the filled column: 1, 3 and 2.
    assert found["a", 1]["z"] == pytest.approx([-((3 / 2) ** 0.5), 0, 0, 0]) and found["a", 3]["z"] == pytest.approx([0, (3 / 2) ** 0.5, 0, 0])
    assert found["b", 1]["z"] == [0.0] * 4


def test_feature_sets_store_each_value_once(spark, tmp_path):
    schema, entries = "uid long, a double, c int", [("a", "numeric"), ("c", "category")]
    train = spark.createDataFrame([(uid, float(uid), uid % 2) for uid in range(10)], schema)
    test = spark.createDataFrame([(20, 1.0, 5), (21, -1.0, 0), (22, 4.0, -2), (23, float("nan"), None)], schema)
    labels = spark.createDataFrame([(uid, uid % 2) for uid in range(10)], "uid long, y int")
    fs = write_feature_set(feat.build_feature_set(train, test, labels, entries), str(tmp_path / "set"))
    for variant in ("raw", "nonan"):
        stored = spark.read.parquet(str(tmp_path / f"set/rows/variant={variant}"))
        assert sorted(stored.columns) == ["split", "uid", "values", "y"]
        assert {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()} == {"train": 9, "train_valid": 1, "train_all": 10, "test": 4}
    assert fs.columns == ["a", "c_0", "c_1", "c_5"]
    raw = {r["uid"]: r for r in fs.split("test", "raw").collect()}
    assert [raw[uid]["values"] for uid in (20, 21, 22, 23)] == [[1, 0, 0, 1], [None, 1, 0, 0], [4, 0, 0, 0], [None, 0, 0, 0]]
    assert raw[21]["features"].toArray()[0] < -1e8
    filled = {r["uid"]: r for r in fs.split("test").collect()}
    assert filled[21]["values"] == [2.5, 1, 0, 0] and filled[21]["features"].toArray().tolist() == [2.5, 1, 0, 0]
    assert filled[20]["features_z"].toArray() == pytest.approx([-(2**0.5), -(3**-0.5), 0, 3**0.5])
