"""Applicants scored as they arrive, and a model kept current as their labels arrive."""

from __future__ import annotations

import io
import uuid

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators.applicant_model import ALPHA, ApplicantModel, FitSums, typical_values
from rankforge.operators.clean import clean_rows
from rankforge.operators.predictions import distinct_labels
from rankforge.plans.applicant_jobs import saved_model
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir
from rankforge.sources.tables import KEY
from rankforge.streaming.jobs import _glob, file_stream, run_until_drained

_UPDATES = "batch long, attempt string, levels array<struct<feature:string,level:int>>, sums binary"


def row_digest(columns: list[str]) -> Column:
    """Two numbers that tell rows apart; the second says where values are missing, which the first skips."""
    return F.struct(F.xxhash64(*columns).alias("values"), F.xxhash64(*[F.col(c).isNull() for c in columns]).alias("gaps"))


def score_applicant_stream(spark: SparkSession, source: str, schema, model_path: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Score applicants from the files matching ``source`` with the model saved at ``model_path``.

    Each row is scored on its own and appended under ``out``. Started again with the same ``out``, the
    stream goes on where it stopped. Returns ``uid, pred`` of each distinct row received so far: a row
    that is repeated, or a file that is delivered again, counts once."""
    model = ApplicantModel.load(spark, model_path)
    rows = file_stream(spark, source, schema, files_per_batch)
    scored = rows.select(F.col(KEY).cast("long").alias(KEY), row_digest(rows.columns).alias("row"), model.score().alias("pred"))
    query = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/scores")
    )
    run_until_drained(query)
    return spark.read.schema(scored.schema).parquet(f"{out}/scores").dropDuplicates([KEY, "row"]).select(KEY, "pred")


def score_applicant_stream_job(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Scores of the test applicants, read as a stream, by a saved ridge model."""
    t, out = Inputs(spark, base), work_dir(spark, "applicant-stream")
    saved_model(t, f"{out}/model", alpha)
    schema = t.test.select(KEY, *t.features).schema
    return score_applicant_stream(spark, _glob(base, "test_features"), schema, f"{out}/model", out)


class ModelLog:
    """The sums after each batch of labels, and the uids that each batch added.

    A batch counts once its line is in the log. One that was cut off before is done again under a new
    name, and the uids of its first attempt are never read."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out

    def lines(self) -> DataFrame:
        try:
            return self.spark.read.schema(_UPDATES).parquet(f"{self.out}/updates")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _UPDATES)

    def attempts(self) -> dict[int, str]:
        return {r["batch"]: r["attempt"] for r in self.lines().select("batch", "attempt").collect()}

    def sums(self, typical: dict[str, float]) -> FitSums | None:
        """Sums after the last batch."""
        last = self.lines().orderBy(F.desc("batch")).first()
        if last is None:
            return None
        return FitSums(typical, tuple((v["feature"], v["level"]) for v in last["levels"]), np.load(io.BytesIO(last["sums"])))

    def append(self, batch: int, attempt: str, sums: FitSums) -> None:
        packed = io.BytesIO()
        np.save(packed, sums.sums)
        line = self.spark.createDataFrame([(batch, attempt, list(sums.levels), packed.getvalue())], _UPDATES)
        line.coalesce(1).write.mode("append").parquet(f"{self.out}/updates")


def refresh_model_stream(
    spark: SparkSession, t: Inputs, source: str, schema, out: str, alpha: float = ALPHA, files_per_batch: int | None = None
) -> ApplicantModel | None:
    """Keep a ridge model current as labels arrive; returns the last one, or None without any label.

    A batch adds the sums of its newly labelled rows to those so far and saves the model fitted to the
    total under ``out/models``, so earlier rows are never read again. A label that comes again changes
    nothing. Started again with the same ``out``, the stream goes on where it stopped."""
    clean = clean_rows(t.train.select(KEY, *t.features))
    typical, log = typical_values(t.train, t.numerics), ModelLog(spark, out)

    def update(labels: DataFrame, batch: int) -> None:
        done = log.attempts()
        if batch in done:
            return
        new = distinct_labels(labels)
        if done:
            new = new.join(spark.read.schema("uid long").parquet(*[f"{out}/uids/{a}" for a in done.values()]), KEY, "left_anti")
        attempt = f"{batch}-{uuid.uuid4().hex[:8]}"
        rows = clean.join(new, KEY).checkpoint()
        rows.select(F.col(KEY).cast("long").alias(KEY)).write.parquet(f"{out}/uids/{attempt}")
        before, own = log.sums(typical), FitSums.of(rows, typical, t.categories)
        total = own if before is None else before + own
        if total.sums[0, 0]:
            total.fit(alpha).save(spark, f"{out}/models/{attempt}")
        log.append(batch, attempt, total)

    query = (
        file_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    total = log.sums(typical)
    return total.fit(alpha) if total is not None and total.sums[0, 0] else None


def refresh_model_stream_job(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """Scores of the test applicants by a model that learned its labels from a stream."""
    t = Inputs(spark, base)
    model = refresh_model_stream(spark, t, _glob(base, "train_labels"), t.labels.schema, work_dir(spark, "model-stream"), alpha)
    test = clean_rows(t.test.select(KEY, *t.features))
    return test.select(F.col(KEY).cast("long").alias(KEY), (model.score() if model else F.lit(None).cast("double")).alias("pred"))
