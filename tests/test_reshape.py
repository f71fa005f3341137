"""Cleaning, reshaping, relational and feature helpers on small rows built here (with gaps and ties)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import scalar as fn
from quarry.operators import features as fe
from quarry.operators import relational as rel
from quarry.operators import reshape as rs
from quarry.operators.udf import expression_stage, map_column, register_function


def test_drop_missing_rows(spark):
    rows = [(1.0, 2.0, 3.0), (4.0, 5.0, 6.0), (None, None, None), (None, 8.0, None), (9.0, 10.0, 11.0),
            (12.0, 13.0, 14.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    assert rel.drop_missing_rows(df, "any").count() == 4
    assert rel.drop_missing_rows(df, "all").count() == 5
    assert rel.drop_missing_rows(df, "any", subset=["c"]).count() == 4
    assert rel.drop_missing_rows(df, "any", subset=["a", "c"]).count() == 4


def test_blank_strings_count_as_missing_on_request(spark):
    df = spark.createDataFrame([("x", ""), ("y", "z"), ("w", None)], "a string, b string")
    assert rel.drop_missing_rows(df, "any").count() == 2
    assert rel.drop_missing_rows(df, "any", blanks=True).count() == 1


def test_dummies(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["a", "a", "b", "b", "a", None, "b", None])],
                               "id long, x string")
    wide = rs.one_hot(df, ["x"], drop_first=False).orderBy("id").collect()
    assert [(r.x_a, r.x_b) for r in wide] == [(1, 0), (1, 0), (0, 1), (0, 1), (1, 0), (0, 0), (0, 1), (0, 0)]
    long = rs.one_hot_long(df, "id", ["x"], drop_first=True).orderBy("id").collect()
    assert [(r.id, r.feature, r.value) for r in long][:3] == [(0, "x_b", 0), (1, "x_b", 0), (2, "x_b", 1)]


def test_imputation(spark):
    rows = [(1.0, 10.0, None, True, "a"), (None, 20.0, None, False, "b"), (3.0, 30.0, None, True, None),
            (None, 40.0, None, None, "b")]
    df = spark.createDataFrame(rows, "g double, full double, empty double, flag boolean, s string")
    dropped = rel.drop_empty_columns(df)
    assert "empty" not in dropped.columns
    filled = rs.impute_mode(rs.impute_mean(dropped, ["g"]), ["s", "flag"]).collect()
    assert [r.g for r in filled] == [1.0, 2.0, 3.0, 2.0]
    assert [r.s for r in filled] == ["a", "b", "b", "b"]
    assert [r.flag for r in filled] == [True, False, True, True]


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "s string")
    assert [r.s for r in rs.impute_mode(df, ["s"]).collect()] == ["b", "a", "a"]


def test_outliers_and_removal(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double")
    flags = {r.id: r.x_outlier for r in rs.flag_outliers(df, ["x"]).collect()}
    assert flags == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False}
    assert sorted(r.id for r in rs.remove_outliers(df, ["x"]).collect()) == [0, 1, 2, 3]


def test_melt_pivot_round_trip(spark):
    df = spark.createDataFrame([("A", 1.0, None), ("B", 3.0, 4.0)], "c string, `2000` double, `2001` double")
    long = rs.melt(df, ["c"], ["2000", "2001"], "year", "v")
    assert long.count() == 4
    wide = rs.pivot(long, "c", "year", "v", values=["2000", "2001"]).orderBy("c").collect()
    assert [tuple(r) for r in wide] == [("A", 1.0, None), ("B", 3.0, 4.0)]


def test_members_negation_keeps_null(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    assert sorted(r.c or "" for r in rel.filter_members(df, "c", ["x"], negate=True).collect()) == ["", "y"]


def test_joins_rename_clashes(spark):
    a = spark.createDataFrame([(1, "p")], "k long, v string")
    b = spark.createDataFrame([(1, "q"), (None, "z")], "k long, v string")
    assert rel.join_inner(a, b, "k").columns == ["k", "v_x", "v_y"]
    assert rel.join_anti(b, a, "k").count() == 1


def test_parsers(spark):
    df = spark.createDataFrame([("217,786,000", "1999-02-28T00:00:00Z", "Name (x) (1999)", "January 1st, 2017"),
                                ("1e5", "bad", "No year", "02/03/2017")], "amt string, d string, t string, txt string")
    rows = df.select(fn.parse_amount("amt").alias("a"), fn.parse_date_prefix("d").alias("d"),
                     fn.extract_title_year("t").alias("t"),
                     fn.parse_timestamp("txt", ["MMMM d, yyyy", "MM/dd/yyyy"]).alias("ts")).collect()
    assert rows[0].a == 217786000 and rows[1].a is None
    assert str(rows[0].d) == "1999-02-28" and rows[1].d is None
    assert (rows[0].t.name, rows[0].t.year, rows[0].t.century) == ("Name (x)", 1999, "19xx")
    assert (rows[1].t.name, rows[1].t.year) == ("No year", None)
    assert str(rows[0].ts)[:10] == "2017-01-01" and str(rows[1].ts)[:10] == "2017-02-03"


def test_csv_fields(spark):
    df = spark.createDataFrame([('\ufeff"a, b","c ""d""",,',)], "line string")
    assert df.select(fn.csv_fields("line").alias("f")).first().f == ["a, b", 'c "d"', "", ""]


def test_udf_helpers(spark):
    df = spark.createDataFrame([("ab",), (None,)], "s string")
    assert [r.s for r in map_column(df, "s", lambda v: v.upper(), "string").collect()] == ["AB", None]
    register_function(spark, "twice", lambda v: v * 2, "long")
    assert spark.sql("SELECT twice(21L) AS x").first().x == 42
    stage = expression_stage("SELECT *, length(s) AS n FROM __THIS__")
    assert [r.n for r in stage.transform(df).collect()] == [2, None]


def test_feature_helpers(spark):
    df = spark.createDataFrame([(1.0, "a|b"), (3.0, None), (5.0, "b")], "x double, g string")
    scale = fe.scale_min_max(df, ["x"])
    assert [r.x_scaled for r in scale(df).collect()] == [0.0, 0.5, 1.0]
    hot = fe.multi_hot(df, "g", r"\|", ["a", "b"]).collect()
    assert [(r.g_a, r.g_b) for r in hot] == [(1, 1), (0, 0), (0, 1)]
    assert fe.power_features(df, "x", 3).first().x_3 == 1.0
    arr = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0],)], "v array<double>")
    assert arr.select(fe.pool_features("v", 4)).first().pooled == [3.0, 4.0, 5.0, 6.0]
