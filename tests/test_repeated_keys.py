"""Repeated record keys: versions compare all columns, but only keys and digests are shuffled."""

import tempfile

from quarry.plans import catalog
from quarry.sources.tables import SCHEMAS


def test_versions_compare_whole_rows(spark):
    root = tempfile.mkdtemp(prefix="repeated-")
    # Made-up plays: NULL is not an empty text, text may not move between columns, and -0.0 equals 0.0.
    columns = spark.createDataFrame([], SCHEMAS["play_log"]).columns

    def play(session, **values):
        row = dict.fromkeys(columns) | {"session_id": session, "item_in_session": 1} | values
        return tuple(row[c] for c in columns)

    plays = [play(1, artist="a"), play(1, artist="a"), play(2, artist=""), play(2), play(3, artist="ab", song="c"), play(3, artist="a", song="bc"),
             play(4, length=0.0), play(4, length=-0.0), play(5)]
    spark.createDataFrame(plays, SCHEMAS["play_log"]).write.parquet(f"{root}/play_log.parquet")
    for name in ("trial_units", "movie_ratings"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    found = catalog.repeated_record_keys(spark, root)
    assert sorted((r.record_key, r.times, r.versions) for r in found.collect()) == [("1/1", 2, 1), ("2/1", 2, 2), ("3/1", 2, 2), ("4/1", 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "user_agent" in line]
