"""Jobs over the listening-service event log (``play_log``).

The log arrives in arrival order with late rows and exact repeats; a repeat
is recognised by its (session_id, item_in_session) pair.  Logged-out and guest
rows carry an empty ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import utc_date, utc_hour
from quarry.operators.relational import with_scalars
from quarry.operators.windows import actions_between_markers, event_phase
from quarry.session import stored
from quarry.sources.tables import table

EVENT_KEY = ["session_id", "item_in_session"]


def _known_user() -> F.Column:
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def _plays(spark: SparkSession, root: str) -> DataFrame:
    """Song plays (page NextSong), one row per event."""
    return (table(spark, root, "play_log").where(F.col("page") == "NextSong")
            .dropDuplicates(EVENT_KEY))


def songs_between_home_visits(spark: SparkSession, root: str) -> DataFrame:
    """Average number of songs a user plays between two visits to the home page.

    Each user's timeline is read newest first; the period of a row is the
    number of Home visits at or after it.  Songs are counted per (user,
    period) and averaged over periods that hold at least one song.
    """
    log = table(spark, root, "play_log").where(_known_user() & F.col("page").isin("Home", "NextSong"))
    result = actions_between_markers(
        log.select("user_id", "ts", "page", *EVENT_KEY), "user_id", "ts",
        marker=F.col("page") == "Home", action=F.col("page") == "NextSong",
        dedupe_on=EVENT_KEY)
    return result.select("periods", F.col("mean_actions").alias("mean_songs"))


SONGS_BETWEEN_HOME_VISITS_SQL = """
WITH d AS (
  SELECT DISTINCT session_id, item_in_session, user_id, ts, page FROM play_log
  WHERE user_id IS NOT NULL AND user_id <> '' AND page IN ('Home', 'NextSong')
), p AS (
  SELECT user_id, page,
         SUM(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM d
), c AS (
  SELECT user_id, period, COUNT(*) AS n FROM p WHERE page = 'NextSong' GROUP BY user_id, period
)
SELECT CAST(COUNT(*) AS BIGINT) AS periods, CAST(AVG(n) AS DOUBLE) AS mean_songs FROM c
"""


def downgrade_phase(spark: SparkSession, root: str) -> DataFrame:
    """Label every event of a known user with the downgrades the user submits from then on."""
    log = (table(spark, root, "play_log").where(_known_user())
           .select("user_id", *EVENT_KEY, "ts", "page", "level"))
    phased = event_phase(log, "user_id", "ts", F.col("page") == "Submit Downgrade",
                         dedupe_on=EVENT_KEY)
    return phased.select("user_id", "session_id", "item_in_session", "ts", "page", "level",
                         F.col("phase").cast("long").alias("phase"))


DOWNGRADE_PHASE_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, session_id, item_in_session, ts, page, level FROM play_log
  WHERE user_id IS NOT NULL AND user_id <> ''
)
SELECT user_id, session_id, item_in_session, ts, page, level,
       CAST(SUM(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_id ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM d
"""


def hourly_song_plays(spark: SparkSession, root: str) -> DataFrame:
    """Number of songs played in each UTC hour of the day, guests included."""
    plays = _plays(spark, root)
    return (plays.groupBy(utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


HOURLY_SONG_PLAYS_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS plays
FROM (SELECT DISTINCT session_id, item_in_session, ts FROM play_log WHERE page = 'NextSong')
GROUP BY 1
"""


def guest_unvisited_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages present in the log that no row with an empty user id ever visited.

    One grouped pass replaces "all pages EXCEPT guest pages": each page keeps
    a flag of whether any guest row touched it.
    """
    log = table(spark, root, "play_log")
    return (log.groupBy("page")
            .agg(F.max(F.coalesce(F.col("user_id") == "", F.lit(False)).cast("int")).alias("guest"))
            .where(F.col("guest") == 0).select("page"))


GUEST_UNVISITED_PAGES_SQL = """
SELECT page FROM (SELECT DISTINCT page FROM play_log)
EXCEPT
SELECT page FROM (SELECT DISTINCT page FROM play_log WHERE user_id = '')
"""


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists, ties broken by artist name."""
    counts = (_plays(spark, root).where(F.col("artist").isNotNull())
              .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))
    top = counts.orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("artist").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist", "plays")


TOP_ARTISTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, artist, plays FROM (
  SELECT artist, plays, ROW_NUMBER() OVER (ORDER BY plays DESC, artist ASC) AS rank FROM (
    SELECT artist, CAST(COUNT(*) AS BIGINT) AS plays
    FROM (SELECT DISTINCT session_id, item_in_session, artist FROM play_log
          WHERE page = 'NextSong' AND artist IS NOT NULL)
    GROUP BY artist))
WHERE rank <= 10
"""


def users_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known users per gender value."""
    log = table(spark, root, "play_log").where(_known_user() & F.col("gender").isNotNull())
    return log.groupBy("gender").agg(F.count_distinct("user_id").alias("users"))


USERS_BY_GENDER_SQL = """
SELECT gender, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users FROM play_log
WHERE user_id IS NOT NULL AND user_id <> '' AND gender IS NOT NULL GROUP BY gender
"""


def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Play count per song title: the map (title, 1) and reduce (sum) of a word count."""
    plays = _plays(spark, root).where(F.col("song").isNotNull())
    return plays.groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


SONG_PLAY_COUNTS_SQL = """
SELECT song, CAST(COUNT(*) AS BIGINT) AS plays
FROM (SELECT DISTINCT session_id, item_in_session, song FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL)
GROUP BY song
"""


def song_length_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of song length per level."""
    from quarry.operators.aggregates import summary_stats
    plays = _plays(spark, root).where(F.col("length").isNotNull())
    return summary_stats(stored(plays.select("level", "length")), "length", by=["level"])


SONG_LENGTH_SUMMARY_SQL = """
SELECT level, CAST(COUNT(*) AS BIGINT) AS n, AVG(length) AS mean, STDDEV_SAMP(length) AS stddev,
       MIN(length) AS min, QUANTILE_CONT(length, 0.25) AS p25, QUANTILE_CONT(length, 0.5) AS p50,
       QUANTILE_CONT(length, 0.75) AS p75, MAX(length) AS max
FROM (SELECT DISTINCT session_id, item_in_session, level, length FROM play_log
      WHERE page = 'NextSong' AND length IS NOT NULL)
GROUP BY level
"""


def daily_listeners_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog++, relative sd ``rsd``).

    Repeats do not change a distinct count, so no de-duplication shuffle is
    needed; only fixed-size sketches leave each task.
    """
    log = table(spark, root, "play_log").where(_known_user() & (F.col("page") == "NextSong"))
    return (log.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_est")))


PLAY_LOG_COLUMNS = ["user_id", "session_id", "item_in_session", "ts", "event_time", "event_date", "page",
                    "auth", "level", "artist", "song", "length", "first_name", "last_name", "gender",
                    "location", "status"]

TS_LOW_MS = 946_684_800_000     # 2000-01-01T00:00:00Z
TS_HIGH_MS = 4_102_444_800_000  # 2100-01-01T00:00:00Z


def clean_play_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into (clean events, rejects).

    Rejects have a NULL ts, session_id or page, or a ts outside 2000..2100.
    Clean events drop guest and logged-out rows and repeats, and gain the UTC
    event time and date.
    """
    valid = (F.col("ts").isNotNull() & F.col("session_id").isNotNull() & F.col("page").isNotNull()
             & (F.col("ts") >= TS_LOW_MS) & (F.col("ts") < TS_HIGH_MS))
    rejects = raw.where(~valid)
    clean = (raw.where(valid & F.col("user_id").isNotNull() & (F.trim("user_id") != ""))
             .dropDuplicates(EVENT_KEY)
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withColumn("event_date", utc_date("ts"))
             .select(*PLAY_LOG_COLUMNS))
    return clean, rejects


def ingest_play_log(spark: SparkSession, source: str, target: str, rejects_target: str) -> dict[str, int]:
    """Read the raw log file(s) at ``source`` with the declared schema and write the clean table.

    The clean table is written partitioned by ``event_date`` and overwritten on
    a rerun, so running the job twice leaves one copy.  Rejects go to their own
    folder.  Returns the row counts of both outputs.
    """
    from quarry.sources.tables import SCHEMAS
    raw = spark.read.schema(SCHEMAS["play_log"]).parquet(source)
    clean, rejects = clean_play_log(raw)
    clean.write.mode("overwrite").partitionBy("event_date").parquet(target)
    rejects.write.mode("overwrite").parquet(rejects_target)
    written = spark.read.parquet(target)
    return {"clean": written.count(), "rejects": spark.read.parquet(rejects_target).count()}


def play_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the written table."""
    from quarry.session import work_dir
    from quarry.sources.tables import table_path
    out = work_dir(spark, "play_log_ingest")
    ingest_play_log(spark, table_path(root, "play_log"), f"{out}/events", f"{out}/rejects")
    return spark.read.parquet(f"{out}/events").select(*PLAY_LOG_COLUMNS)


PLAY_LOG_INGEST_SQL = """
SELECT DISTINCT user_id, session_id, item_in_session, ts, make_timestamp(ts * 1000) AS event_time,
       CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, page, auth, level, artist, song, length,
       first_name, last_name, gender, location, status
FROM play_log
WHERE ts IS NOT NULL AND session_id IS NOT NULL AND page IS NOT NULL
  AND ts >= 946684800000 AND ts < 4102444800000
  AND user_id IS NOT NULL AND trim(user_id) <> ''
"""


def listener_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per known user and session: songs played, first and last event time, and length in minutes."""
    log = (table(spark, root, "play_log").where(_known_user())
           .select("user_id", "session_id", "item_in_session", "ts", "page").dropDuplicates(EVENT_KEY))
    return log.groupBy("user_id", "session_id").agg(
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("songs"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), ((F.max("ts") - F.min("ts")) / 60000.0).alias("minutes"))


LISTENER_SESSIONS_SQL = """
SELECT user_id, session_id, CAST(COUNT(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS songs,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts, (MAX(ts) - MIN(ts)) / 60000.0 AS minutes
FROM (SELECT DISTINCT user_id, session_id, item_in_session, ts, page FROM play_log
      WHERE user_id IS NOT NULL AND user_id <> '')
GROUP BY user_id, session_id
"""


def level_report(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct users and songs per subscription level and authentication state, written in
    SQL over a temporary view of the log."""
    from quarry.operators.relational import sql_over_views
    log = table(spark, root, "play_log").dropDuplicates(EVENT_KEY)
    return sql_over_views(spark, """
        SELECT level, auth, COUNT(*) AS events,
               COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users,
               COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS songs
        FROM quarry_play_log GROUP BY level, auth""", {"quarry_play_log": log})


LEVEL_REPORT_SQL = """
SELECT level, auth, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS BIGINT) AS users,
       CAST(COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS BIGINT) AS songs
FROM (SELECT DISTINCT * FROM play_log) GROUP BY level, auth
"""


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new listeners who play songs again in the weeks after.

    Weeks begin on Monday (UTC).  Every cohort has a row for each week up to the
    latest one in the log, also where none of its listeners came back.
    """
    day = utc_date("ts")
    plays = table(spark, root, "play_log").where(_known_user() & (F.col("page") == "NextSong") & F.col("ts").isNotNull())
    weeks = plays.select("user_id", F.next_day(F.date_sub(day, 7), "Mon").alias("week")).distinct()
    # One row per listener, with at most as many weeks as the log spans.
    listeners = weeks.groupBy("user_id").agg(F.min("week").alias("cohort"), F.collect_list("week").alias("weeks"))
    active = stored(listeners.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active")))
    sizes = with_scalars(active.where("week = cohort").select("cohort", F.col("active").alias("listeners")), active.agg(F.max("week").alias("last")))
    grid = sizes.select("cohort", "listeners", F.explode(F.expr("sequence(cohort, last, interval 7 days)")).alias("week"))
    came = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "week"], "left").select(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_after"), "listeners",
        came.alias("active"), (came / F.col("listeners")).alias("share"))


LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM play_log WHERE page = 'NextSong' AND user_id <> ''),
c AS (SELECT user_id, MIN(week) AS cohort FROM w GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS listeners FROM c GROUP BY cohort),
g AS (SELECT cohort, listeners, unnest(range(CAST((SELECT MAX(week) FROM w) - cohort AS BIGINT) // 7 + 1)) AS n FROM s)
SELECT g.cohort, CAST(g.n AS INTEGER) AS weeks_after, g.listeners, COUNT(w.user_id) AS active, COUNT(w.user_id) / g.listeners AS share
FROM g LEFT JOIN c ON c.cohort = g.cohort LEFT JOIN w ON w.user_id = c.user_id AND w.week = g.cohort + CAST(7 * g.n AS INTEGER)
GROUP BY g.cohort, g.n, g.listeners
"""
