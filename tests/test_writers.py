"""Submissions and the prediction table keep every row and every other writer's update."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from rankforge.plans.model_jobs import member_spec
from rankforge.plans.prediction_jobs import align_predictions, upsert_predictions
from rankforge.sources.paths import work_dir

PREDICTIONS = "member string, stage string, rep int, fold int, uid long, pred double, written_at timestamp"


def test_upsert_rewrites_only_members_with_new_rows(spark):
    def rows(member, pred, day):
        return spark.createDataFrame([(member, "test", 0, None, 1, pred, dt.datetime(2020, 1, day))], PREDICTIONS)

    store, mode = work_dir(spark, "store"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    upsert_predictions(spark, store, rows("a", 0.1, 1).union(rows("b", 0.1, 1)))
    other = rows("b", 0.9, 2).drop("member")
    other.write.mode("overwrite").parquet(f"{store}/member=b")
    files = {r[0] for r in spark.read.parquet(store).where("member = 'b'").select(F.input_file_name()).collect()}
    merged = upsert_predictions(spark, store, rows("a", 0.5, 3))
    assert {r.member: r.pred for r in merged.collect()} == {"a": 0.5, "b": 0.9}
    assert {r[0] for r in spark.read.parquet(store).where("member = 'b'").select(F.input_file_name()).collect()} == files
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_rounds_in_a_solution_name_are_used():
    assert member_spec("trees_r_feat3_rounds1520")[0].params["rounds"] == 1520
    assert member_spec("trees_feat0")[0].params["rounds"] == 200


def test_alignment_reports_members_that_lack_rows(spark):
    """Made-up scores: member b lacks one of three applicants."""
    folder = tempfile.mkdtemp(prefix="rankforge-align-")
    rows = [("a", u, 0.5) for u in (1, 2, 3)] + [("b", u, 0.1) for u in (1, 3)]
    preds = spark.createDataFrame(rows, "member string, uid long, pred double").selectExpr(
        "member", "'test' as stage", "0 as rep", "cast(null as int) as fold", "uid", "pred", "timestamp '2016-03-01 00:00:00' as written_at"
    )
    preds.write.parquet(f"{folder}/member_predictions.parquet")
    spark.createDataFrame([(1, 1)], "uid long, y int").write.parquet(f"{folder}/train_labels.parquet")
    got = {r.uid: r.preds for r in align_predictions(spark, folder, f"{folder}/out").collect()}
    assert got == {1: [0.5, 0.1], 2: [0.5, None], 3: [0.5, 0.1]}
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/out/members_lacking_rows").collect()] == [("b", 3, 1)]
