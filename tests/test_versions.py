"""Replacing tables, filling attributes and merging logs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cleaning
from cartwheel.plans import ingest
from cartwheel.plans.tables import events
from cartwheel.sources import versions
from cartwheel.sources.events import EVENT_COLUMNS
from tests.conftest import data_dir
from tests.fixtures import events_df, ts


def values(df):
    return sorted(r[0] for r in df.collect())


def test_readers_keep_the_version_they_started_with(spark, scratch):
    path = f"{scratch}/table"
    assert not versions.has_version(spark, path)
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, path)
    versions.replace_table(spark.range(3), path)
    old = versions.read_current(spark, path)
    versions.replace_table(old.select(F.col("id") + 10), path)  # reads what it replaces
    assert values(old) == [0, 1, 2] and values(versions.read_current(spark, path)) == [10, 11, 12]
    for i in range(12):
        versions.replace_table(spark.range(i), path)
    assert versions.read_current(spark, path).count() == 11


def test_a_halted_write_leaves_the_old_table(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    versions.replace_table(spark.range(3), path)
    # one partition is written, the other fails
    broken = spark.range(0, 200, 1, 2).select(
        F.when(F.col("id") == 150, F.raise_error(F.lit("halted"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="halted"):
        versions.replace_table(broken, path)
    assert values(versions.read_current(spark, path)) == [0, 1, 2]
    with pytest.raises(ValueError, match="5 rows written"):
        versions.replace_table(spark.range(5), path, expected_rows=6)
    assert values(versions.read_current(spark, path)) == [0, 1, 2]

    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(versions, "create_marker", stop)  # stopped between writing and switching
    with pytest.raises(KeyboardInterrupt):
        versions.replace_table(spark.range(7), path)
    assert values(versions.read_current(spark, path)) == [0, 1, 2]


def test_filling_attributes(spark):
    # rows made up for the test: code, brand, category id, product id
    rows = [("a.b", "x", 1, 1), ("a.b", "NaN", 1, 1), ("A.b", "y", 1, 2), (None, None, 1, 2), ("NaN", " y", 1, 2),
            (None, None, 2, 3), ("c", "z", None, None), (None, None, None, None), ("", "", 4, 4), (None, None, 4, 4)]
    log = events_df(spark, [(ts("2024-01-01 00:00:00"), "view", p, c, code, brand, 1.0, 1, "s")
                            for code, brand, c, p in rows])
    filled = cleaning.fill_missing_attributes(log, cleaning.usual_attributes(log))
    assert filled.columns == EVENT_COLUMNS
    got = Counter((r.category_code, r.brand, r.category_id, r.product_id) for r in filled.collect())
    assert got == Counter([("a.b", "x", 1, 1), ("a.b", "x", 1, 1), ("A.b", "y", 1, 2), ("a.b", " y", 1, 2),
                           ("a.b", " y", 1, 2), (None, None, 2, 3), ("c", "z", None, None),
                           (None, None, None, None), ("", "", 4, 4), ("", "", 4, 4)])
    again = cleaning.fill_missing_attributes(filled, cleaning.usual_attributes(filled))
    assert again.exceptAll(filled).count() == 0 and again.count() == len(rows)


def test_filled_log_replaces_the_earlier_one(spark, scratch):
    log = events(spark, data_dir("odd"))
    log.filter("event_type = 'view'").write.parquet(f"{scratch}/shop_events.parquet")
    first = ingest.fill_missing_attributes(spark, scratch)
    rows = first.count()
    log.filter("event_type = 'cart'").write.mode("append").parquet(f"{scratch}/shop_events.parquet")
    assert ingest.fill_missing_attributes(spark, scratch).count() > rows == first.count()


def test_merged_log_is_written_once(spark, scratch):
    for name in ("shop_events", "raw_event_lines"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(50).write.parquet(f"{scratch}/{name}.parquet")
    first = ingest.merge_event_logs(spark, scratch)
    spark.read.parquet(f"{data_dir('odd')}/shop_events.parquet").write.mode("append").parquet(
        f"{scratch}/shop_events.parquet")
    assert ingest.merge_event_logs(spark, scratch).inputFiles() == first.inputFiles()
