"""How likely each contract is to stop watching, learned from the outcomes of other contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.sources.lake import checkpointed

_FEATURES = ["active_days", "idle_days"]


def activity(rows: DataFrame, end: dt.date) -> DataFrame:
    """Contracts with a record up to ``end``: active days, days since the last one, and whether none follow after ``end``.

    ``rows`` holds the observed days and the days that decide the outcome.
    """
    days = rows.where("contract is not null").select("contract", "event_date").distinct()
    observed = F.when(F.col("event_date") <= F.lit(end), F.col("event_date"))
    return (
        days.groupBy("contract")
        .agg(F.count(observed).alias("active_days"), F.datediff(F.lit(end), F.max(observed)).alias("idle_days"), (F.max("event_date") <= F.lit(end)).alias("lapsed"))
        .where("active_days > 0")
    )


def lapse_risk(contracts: DataFrame) -> DataFrame:
    """Add ``lapse_probability`` to the rows of ``activity``.

    Contracts are parted by hash into two halves, and each half is scored by a
    logistic model of the other, so no outcome has a part in its own estimate.
    The models learn from counts by active and idle days, which stay small
    however many contracts there are. Two imaginary contracts of little weight,
    one lapsed and one not, keep the models defined when outcomes are missing.
    """
    halves = checkpointed(contracts.withColumn("half", F.pmod(F.xxhash64("contract"), F.lit(2)).cast("int")))
    counts = checkpointed(halves.groupBy("half", *_FEATURES, F.col("lapsed").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight")))
    imaginary = counts.sparkSession.createDataFrame([(None, 1, 0, 0.0, 0.1), (None, 1, 0, 1.0, 0.1)], counts.schema)
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    logits = []
    for half in (0, 1):
        others = counts.where(F.col("half") != half).unionByName(imaginary)
        model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assemble.transform(others))
        logits.append(sum((float(w) * F.col(c) for w, c in zip(model.coefficients, _FEATURES, strict=True)), F.lit(float(model.intercept))))
    logit = F.when(F.col("half") == 0, logits[0]).otherwise(logits[1])
    return halves.select("contract", "active_days", "lapsed", (1 / (1 + F.exp(-logit))).alias("lapse_probability"))
