"""Learning jobs: response prediction over the archive, event turnout forecasts and group
recommendations over archived RSVPs to past events.

All learn from what came before an instant and are measured on what came after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.columns import DAY_MS, utc_day_start
from rollcall.operators import forecasting as FC
from rollcall.operators import recommending as RC
from rollcall.sources.tables import read_archive, read_history

# 2024-04-08 UTC, two thirds into the RSVPs to past events.
HISTORY_CUTOFF_MS = 1_712_534_400_000


def holdout_cutoff(rows: DataFrame, time_col: str, holdout_days: int) -> int:
    """Start of the UTC day ``holdout_days - 1`` days before the newest row's day."""
    newest = rows.agg(F.max(time_col)).first()[0]
    return utc_day_start(newest) - (holdout_days - 1) * DAY_MS


def response_prediction(spark: SparkSession, data_dir: str, holdout_days: int = 1) -> DataFrame:
    """Probability that each archived RSVP is a yes, learnt from earlier RSVPs."""
    archive = read_archive(spark, data_dir)
    return FC.predict_responses(archive, holdout_cutoff(archive, "mtime", holdout_days))


def event_turnout_forecast(spark: SparkSession, data_dir: str, cutoff_ms: int = HISTORY_CUTOFF_MS) -> DataFrame:
    """Each event's final yes count, forecast from the replies of its first day. ``turnout_errors`` says
    how far off the forecasts are."""
    return FC.forecast_turnout(FC.event_turnout(read_history(spark, data_dir)), cutoff_ms)


def group_recommendations(spark: SparkSession, data_dir: str, cutoff_ms: int = HISTORY_CUTOFF_MS) -> DataFrame:
    """Ten groups to recommend to each member, learned from the replies before ``cutoff_ms``."""
    return RC.recommend_groups(read_history(spark, data_dir).where(F.col("mtime") < F.lit(cutoff_ms)))


def recommendation_hits(spark: SparkSession, data_dir: str, cutoff_ms: int = HISTORY_CUTOFF_MS) -> DataFrame:
    """How many of the groups that members said yes to after ``cutoff_ms`` were recommended to them, and how
    many the most popular groups would have met: one row for each ``list``."""
    history = read_history(spark, data_dir)
    past, later = history.where(F.col("mtime") < F.lit(cutoff_ms)), history.where(F.col("mtime") >= F.lit(cutoff_ms))
    lists = {"recommended": RC.recommend_groups(past), "popular": RC.popular_groups(past)}
    found = [RC.hits(rows, past, later).select(F.lit(name).alias("list"), "targets", "hits") for name, rows in lists.items()]
    return found[0].unionByName(found[1])
