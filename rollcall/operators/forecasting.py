"""Learning from the archive: whether an RSVP will be a yes, and how many yes replies an
event will end with, given its first hours of RSVPs.

Both models learn from the past and are evaluated on the future: rows modified before a
cutoff train the model, every row is scored, and rows from the cutoff on are marked as
held out. Group and member histories enter as smoothed yes rates computed from the
training rows only (joins on the key, so no per-key state leaves Spark). The models are
Spark ML estimators, fitted with distributed optimisers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import DAY_MS, HOUR_MS

# Pseudo-count pulling a key's yes rate towards the overall rate: keys with few
# training rows carry little evidence of their own.
SMOOTHING = 5.0
# Parts that an event's replies are dealt to.
DEALT = 16


def _key_history(train: DataFrame, key: str, label: str) -> DataFrame:
    return train.groupBy(key).agg(F.sum(label).alias(f"{key}_k"),
                                  F.count(F.lit(1)).alias(f"{key}_n"))


def _smoothed_rate(rows: DataFrame, key: str, name: str, prior: float, in_training: F.Column
                   ) -> DataFrame:
    """Add ``<name>_rate`` and ``<name>_history`` from the joined training counts. A
    training row's own label is left out of its rate, so the model cannot learn from it."""
    k = F.coalesce(F.col(f"{key}_k"), F.lit(0.0))
    n = F.coalesce(F.col(f"{key}_n"), F.lit(0))
    own = F.when(in_training, F.col("label")).otherwise(F.lit(0.0))
    seen = n - F.when(in_training, F.lit(1)).otherwise(F.lit(0))
    rate = (k - own + F.lit(SMOOTHING * prior)) / (seen + F.lit(SMOOTHING))
    return (rows.withColumn(f"{name}_rate", rate)
            .withColumn(f"{name}_history", F.log1p(seen.cast("double")))
            .drop(f"{key}_k", f"{key}_n"))


def response_features(archive: DataFrame) -> DataFrame:
    """Per archived RSVP: the label (exactly ``yes``) and what is known before the reply. Guests
    and visibility are part of the reply."""
    hour = F.floor(F.pmod(F.col("mtime"), F.lit(DAY_MS)) / F.lit(HOUR_MS))
    lead_days = (F.col("event.time") - F.col("mtime")) / F.lit(DAY_MS)
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    return archive.select(
        "rsvp_id", "mtime",
        F.col("member.member_id").alias("member_id"),
        F.col("group.group_id").alias("group_id"),
        (F.col("response") == F.lit("yes")).cast("double").alias("label"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.coalesce(F.sign(lead_days) * F.log1p(F.abs(lead_days)), F.lit(0.0)).alias("lead"),
        F.col("event.time").isNull().cast("double").alias("no_event_time"),
    )


RESPONSE_INPUTS = ["member_rate", "member_history", "group_rate", "group_history",
                   "hour_sin", "hour_cos", "lead", "no_event_time"]


def predict_responses(archive: DataFrame, cutoff_ms: int) -> DataFrame:
    """Score every archived RSVP with the probability of a yes, from a logistic
    regression fitted on RSVPs modified before ``cutoff_ms``."""
    rows = response_features(archive)
    in_training = F.col("mtime") < F.lit(cutoff_ms)
    train = rows.where(in_training)
    prior = train.agg(F.avg("label")).first()[0] or 0.5
    scored = rows
    for key, name in (("member_id", "member"), ("group_id", "group")):
        scored = _smoothed_rate(scored.join(_key_history(train, key, "label"), key, "left"),
                                key, name, prior, in_training)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RESPONSE_INPUTS, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(scored.where(F.col("mtime") < F.lit(cutoff_ms)))
    out = model.transform(scored)
    return out.select(
        "rsvp_id", "mtime", (F.col("label") == 1.0).alias("actual_yes"),
        vector_to_array("probability")[1].alias("p_yes"),
        (F.col("prediction") == 1.0).alias("predicted_yes"),
        (F.col("mtime") >= F.lit(cutoff_ms)).alias("held_out"))


def event_turnout(history: DataFrame, early_ms: int = DAY_MS) -> DataFrame:
    """Per event: its first reply's instant, its start, yes replies and all replies within ``early_ms`` of
    the first, and all yes replies."""
    # an event may have a large share of all replies, so its rows are dealt to several tasks
    rows = history.select(
        F.col("event.event_id").alias("event_id"), F.pmod(F.xxhash64("rsvp_id"), F.lit(DEALT)).alias("part"), "mtime",
        F.col("event.time").alias("event_time"), (F.col("response") == F.lit("yes")).alias("yes"))
    starts = rows.groupBy("event_id").agg(F.min("mtime").alias("first_ms"), F.max("event_time").alias("event_time"))
    parts = starts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALT - 1).cast("long"))))
    early = F.col("mtime") < F.col("first_ms") + F.lit(early_ms)
    counted = rows.drop("event_time").join(parts, ["event_id", "part"]).groupBy("event_id", "part", "first_ms", "event_time").agg(
        F.count_if(F.col("yes") & early).alias("early_yes"), F.count_if(early).alias("early_rsvps"),
        F.count_if("yes").alias("final_yes"))
    return counted.groupBy("event_id", "first_ms", "event_time").agg(
        *(F.sum(c).alias(c) for c in ("early_yes", "early_rsvps", "final_yes")))


def forecast_turnout(turnout: DataFrame, cutoff_ms: int) -> DataFrame:
    """Forecast each event's final yes count from its early replies.

    How many replies are still to come depends on how much of an event's life is left: the longer it is until
    it starts, the smaller the share of the early ones. ``growth`` is that factor, learned for each number of
    days ahead from the events that were over by ``cutoff_ms``. A linear model on a log scale (a few very
    large events would otherwise dominate a squared loss) weighs it with the early counts.

    Events whose first reply came at ``cutoff_ms`` or later are held out. Without any event to learn from, the
    early count is the forecast."""
    lead_days = (F.col("event_time") - F.col("first_ms")) / F.lit(DAY_MS)
    events = turnout.withColumns({"lead_days": lead_days, "days": F.floor(lead_days)})
    over = F.coalesce(F.col("event_time") < F.lit(cutoff_ms), F.lit(False))
    known = events.where(over)
    typical = known.agg(F.avg("lead_days"), F.sum("final_yes"), F.sum("early_yes")).first()
    held_out = (F.col("first_ms") >= F.lit(cutoff_ms)).alias("held_out")
    columns = ["event_id", "first_ms", "early_yes", "final_yes", held_out]
    if typical[0] is None:
        return events.select(*columns, F.col("early_yes").cast("double").alias("forecast"))
    growth = (typical[1] + 1) / (typical[2] + 1)
    by_days = known.groupBy("days").agg(((F.sum("final_yes") + SMOOTHING * growth) / (F.sum("early_yes") + SMOOTHING)).alias("growth"))
    rows = events.join(by_days, "days", "left").select(
        *columns, over.alias("over"),
        F.log1p(F.col("early_yes").cast("double")).alias("early"),
        F.log1p(F.col("early_rsvps").cast("double")).alias("replies"),
        F.log1p(F.greatest(F.coalesce("lead_days", F.lit(typical[0])), F.lit(0.0))).alias("lead"),
        F.log(F.coalesce("growth", F.lit(growth))).alias("growth"),
        F.log1p((F.col("final_yes") - F.col("early_yes")).cast("double")).alias("label"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["early", "replies", "lead", "growth"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(rows.where("over"))
    to_come = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(rows).select("event_id", "first_ms", "early_yes", "final_yes", "held_out",
                                        (F.col("early_yes") + to_come).alias("forecast"))


def turnout_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean error of the forecasts of held-out events, and that of the rule that an event's
    early count grows as those of all others did on average."""
    growth = forecasts.where("NOT held_out").agg((F.sum("final_yes") / F.sum("early_yes")).alias("growth"))
    held = forecasts.where("held_out").crossJoin(F.broadcast(growth))  # one row
    return held.agg(F.count(F.lit(1)).alias("events"), F.avg(F.abs(F.col("forecast") - F.col("final_yes"))).alias("error"),
                    F.avg(F.abs(F.col("early_yes") * F.col("growth") - F.col("final_yes"))).alias("rule_error"))
