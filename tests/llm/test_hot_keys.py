"""The join that deals out hot keys gives the rows of a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeloom.llm.hot_keys import join_by_hot_keys


def test_hot_keys_join_like_others(spark):
    keys = ["hot"] * 3000 + [f"k{i % 4000}" for i in range(8000)] + [None, "alone"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    counted = rows.where("key <> 'alone'").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    found = join_by_hot_keys(rows, counted, ["key"], "id")
    assert sorted(found.columns) == ["first", "id", "key"]
    firsts = {}
    for i, key in enumerate(keys):
        firsts.setdefault(key, i)
    assert sorted((r["id"], r["first"]) for r in found.collect()) == [
        (i, firsts[k]) for i, k in enumerate(keys) if k not in (None, "alone")]
    assert join_by_hot_keys(rows, counted.limit(0), ["key"], "id").isEmpty()
