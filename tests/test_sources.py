"""Loading source text files and storing tables."""

import os
import tempfile

import pytest

from souk.sources.catalog import publish_table
from tests.fixtures import raw_tables


def test_publish_table_replaces(spark):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    publish_table(first, "replace_probe", "staging")
    again = publish_table(first.limit(1), "replace_probe", "staging")
    assert again.count() == 1


def test_replacing_a_table_never_leaves_readers_without_one(spark, monkeypatch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    held = publish_table(first, "swap_probe", "staging")
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: (statements.append((text, run(self, "SELECT count(*) FROM staging.swap_probe").first()[0])), run(self, text, *a, **k))[1])
    assert publish_table(first.limit(1), "swap_probe", "staging").count() == 1
    monkeypatch.undo()
    assert not [text for text, _ in statements if text.startswith("DROP")] and {n for _, n in statements} == {2}
    assert held.count() == 2 and spark.table("staging.swap_probe").count() == 1
    wider = publish_table(spark.createDataFrame([("a", 1)], "x string, y int"), "swap_probe", "staging")
    assert [tuple(r) for r in wider.collect()] == [("a", 1)]
