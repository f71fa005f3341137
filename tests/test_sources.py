"""File readers on small files written by the test (made-up contents)."""

from __future__ import annotations

import json
import os
import tempfile


def _folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_csv_lines_with_long_and_empty_fields(spark):
    from quarry.functions.scalar import csv_fields
    long = "x" * 100_000 + ', "" ' * 3
    lines = [("," + "b,", ["", "b", ""]), (f'"{long}",2', [long.replace('""', '"'), "2"]), ('﻿"a",,"c"', ["a", "", "c"]), ("", [""])]
    got = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "i int, line string").select("i", csv_fields("line").alias("f"))
    assert {r.i: r.f for r in got.collect()} == {i: fields for i, (_, fields) in enumerate(lines)}
