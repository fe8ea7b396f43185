"""Trending topics: topic mentions counted over sliding windows, and the counters the
qualifying windows add up to.

Windows are 5 minutes wide and slide every 10 seconds, aligned to the epoch and
half-open, so a mention lies in 30 windows. Mentions are first counted per 10-second
bucket. A window's count then only changes where a bucket enters or leaves it, so it is
the running sum of two changes per bucket, and the rows of single windows are made last,
of the runs that are kept. What is shuffled and sorted grows with the buckets, not with
their 30 windows. Running sums start anew each hour: a topic that takes a third of all
mentions is still spread over many reducers, and none of them holds its whole history.
An hour with too few mentions for any of its windows is left out before they are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import blank_if_null, doc_key, epoch_ms, floor_to, lenient_location

WINDOW_MS = 300_000
SLIDE_MS = 10_000
THRESHOLD = 5
#: Running sums cover the windows that end within so many window widths.
STRETCH_WINDOWS = 12

# Decoded columns topic mentions read, without and with the group's place.
MENTION_INPUTS = ["seq", "arrival_ts", "rsvp_id", "group_topics"]
PLACE_INPUTS = MENTION_INPUTS + ["group_country", "group_lat", "group_lon"]


def mentions(decoded: DataFrame, with_place: bool = False) -> DataFrame:
    """One row per topic listed by the message's group: ``seq``, 1-based ``position``,
    ``rsvp_id``, ``topic_name`` (empty when null) and ``time_ms`` (arrival in epoch ms).
    An empty list gives no row; a topic listed twice gives two. With ``with_place``, the
    group's country (empty when null) and lenient location are carried along."""
    place = []
    if with_place:
        place = [blank_if_null(F.col("group_country")).alias("country"),
                 lenient_location(F.col("group_lat"), F.col("group_lon")).alias("location")]
    exploded = decoded.select(
        "seq", "rsvp_id", epoch_ms(F.col("arrival_ts")).alias("time_ms"), *place,
        F.posexplode("group_topics").alias("pos", "topic"))
    cols = ["seq", (F.col("pos") + 1).cast("int").alias("position"), "rsvp_id",
            blank_if_null(F.col("topic.topic_name")).alias("topic_name"), "time_ms"]
    if with_place:
        cols += ["country", "location"]
    return exploded.select(*cols)


def window_counts(mention_rows: DataFrame, keys: list[str], time_col: str = "time_ms",
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS, above: int = 0) -> DataFrame:
    """Mentions per ``keys`` and sliding window; ``date`` is the window end in epoch ms.
    Only windows holding more than ``above`` mentions appear."""
    per_slide = (mention_rows
                 .select(*keys, floor_to(F.col(time_col), slide_ms).alias("bucket"))
                 .groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n")))
    return spread_buckets(per_slide, keys, window_ms, slide_ms, above)


def spread_buckets(per_slide: DataFrame, keys: list[str], window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS, above: int = 0) -> DataFrame:
    """Window counts greater than ``above``, from ``n`` mentions per ``keys`` and ``bucket``, the start of a
    slide. Several rows of one bucket add up."""
    if window_ms % slide_ms:
        raise ValueError("the window width must be a multiple of the slide")
    length = STRETCH_WINDOWS * window_ms
    first, last, stretch = F.col("bucket") + F.lit(slide_ms), F.col("bucket") + F.lit(window_ms), F.col("stretch")
    # a bucket near the end of a stretch also counts in windows of the next one
    stretches = F.sequence(floor_to(first, length), floor_to(last, length), F.lit(length).cast("bigint"))
    placed = per_slide.select(*keys, "bucket", "n", F.explode(stretches).alias("stretch")).repartition(*keys, "stretch")
    if above:
        # no window holds more than its stretch; sorting by a number first spares most comparisons of texts
        whole = Window.partitionBy("place", *keys, "stretch")
        placed = (placed.withColumn("place", F.xxhash64(*keys, "stretch"))
                  .withColumn("total", F.sum("n").over(whole)).where(F.col("total") > F.lit(above)))
    changes = placed.select(*keys, "stretch", F.inline(F.array(
        F.struct(F.greatest(first, stretch).alias("date"), F.col("n").alias("change")),
        F.struct(F.least(last + F.lit(slide_ms), stretch + F.lit(length)).alias("date"), (-F.col("n")).alias("change")))))
    in_order = Window.partitionBy(*keys, "stretch").orderBy("date")
    runs = changes.select(*keys, "date", F.sum("change").over(in_order).alias("counter"),
                          F.lead("date").over(in_order).alias("until"))
    ends = F.sequence(F.col("date"), F.col("until") - F.lit(slide_ms), F.lit(slide_ms).cast("bigint"))
    return (runs.where((F.col("counter") > F.lit(above)) & (F.col("until") > F.col("date")))
            .select(*keys, "counter", F.explode(ends).alias("date")).select(*keys, "date", "counter"))


def place_counts(parsed: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """What windows on arrival time need of ``parse_feed`` rows: ``n`` mentions per topic, country,
    location and ``bucket``, the start of a slide, and the ``latest`` arrival among them.

    Messages without topics and rejected ones tell how late it is, too: they give rows whose topic and
    bucket are null. Counts of several sets of messages add up to those of all, in any order."""
    time = epoch_ms(F.col("arrival_ts"))
    topics = F.when(F.col("reason").isNull(), F.col("group_topics"))
    rows = parsed.select(
        time.alias("time_ms"), blank_if_null(F.col("group_country")).alias("country"),
        lenient_location(F.col("group_lat"), F.col("group_lon")).alias("location"),
        F.posexplode_outer(topics).alias("pos", "topic"))
    mention = F.col("pos").isNotNull()
    named = {"topic_name": blank_if_null(F.col("topic.topic_name")), "country": F.col("country"),
             "location": F.col("location"), "bucket": floor_to(F.col("time_ms"), slide_ms)}
    return (rows.select("time_ms", "pos", *(F.when(mention, c).alias(name) for name, c in named.items()))
            .groupBy(*named).agg(F.count("pos").alias("n"), F.max("time_ms").alias("latest")))


def windows_from_counts(counts: DataFrame, with_place: bool, threshold: int = THRESHOLD) -> DataFrame:
    """The trending windows that ``place_counts`` rows add up to, globally or for each place."""
    keys = ["topic_name"] + (["country", "location"] if with_place else [])
    per_slide = counts.where(F.col("bucket").isNotNull())
    if not with_place:  # the places of a topic are many, the batches that hold a bucket of one place few
        per_slide = per_slide.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    windows = spread_buckets(per_slide, keys, above=threshold)
    if not with_place:
        return windows.select("topic_name", "counter", "date")
    return windows.select(doc_key(F.col("country"), F.col("topic_name")).alias("key"),
                          "country", "location", "topic_name", "counter", "date")


def trending_windows(mention_rows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``(topic_name, counter, date)`` for windows where a topic is mentioned more than
    ``threshold`` times."""
    return window_counts(mention_rows, ["topic_name"], above=threshold).select("topic_name", "counter", "date")


def trending_country_windows(mention_rows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per ``(topic, country, location)`` windows above the threshold; the threshold
    applies to each location on its own."""
    # a place has few mentions of a topic in one slide: counting them first would shuffle almost as many rows again
    mention = mention_rows.select("topic_name", "country", "location", F.lit(1).cast("bigint").alias("n"),
                                  floor_to(F.col("time_ms"), SLIDE_MS).alias("bucket"))
    counts = spread_buckets(mention, ["topic_name", "country", "location"], above=threshold)
    return counts.select(doc_key(F.col("country"), F.col("topic_name")).alias("key"),
                         "country", "location", "topic_name", "counter", "date")


def global_totals(windows: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Stored counter per topic: the sum of its qualifying window counts (a score; one
    mention can count up to 30 times) and the earliest window end. Sums of sums, so
    counters of earlier totals fold with newer windows. With ``batch_col``, the latest
    batch is kept."""
    batch = [F.max(batch_col).alias(batch_col)] if batch_col else []
    return windows.groupBy("topic_name").agg(
        F.sum("counter").alias("counter"), F.min("date").alias("date"), *batch)


def country_totals(windows: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Stored counter per ``(country, topic)`` over all its locations' qualifying
    windows; date and location from the least ``(date, location)``.

    Windows are added up per location first. That takes numbers only, so no window is sorted."""
    first = F.min(F.struct("date", "location")).alias("first")
    batch = [F.max(batch_col).alias(batch_col)] if batch_col else []
    places = windows.groupBy("country", "topic_name", "location").agg(
        F.sum("counter").alias("counter"), F.min("date").alias("date"), *batch)
    return (places.groupBy("country", "topic_name")
            .agg(F.sum("counter").alias("counter"), first, *batch)
            .select(doc_key(F.col("country"), F.col("topic_name")).alias("key"),
                    "country", F.col("first.location").alias("location"), "topic_name",
                    "counter", F.col("first.date").alias("date"),
                    *([batch_col] if batch_col else [])))


def top_per(rows: DataFrame, partition: str, k: int, score: str = "counter",
            name: str = "topic_name") -> DataFrame:
    """The ``k`` highest ``score`` rows per ``partition``, ties by ``name`` ascending,
    with ``rank`` 1..k. The rank filter lets Spark cut each partition to k rows before
    the shuffle."""
    order = Window.partitionBy(partition).orderBy(F.col(score).desc(), F.col(name).asc())
    return (rows.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(k)))


def top_topics_per_window(mention_rows: DataFrame, k: int = 10) -> DataFrame:
    counts = window_counts(mention_rows, ["topic_name"])
    return top_per(counts, "date", k).select("date", "rank", "topic_name", "counter")


def country_top_topics(country_counters: DataFrame, k: int = 5) -> DataFrame:
    return top_per(country_counters, "country", k).select("country", "rank", "topic_name",
                                                          "counter")
