"""Landed CSV lines: parsing rules, quarantine, once-per-file loading, CSV reader."""

import csv
import datetime as dt
import io
import re

from cartwheel.operators.cleaning import normalize_events
from cartwheel.sources.events import EVENT_COLUMNS, read_events_csv, write_if_absent

HEADER = ",".join(EVENT_COLUMNS)

# Made-up landed files: a clean line, a UTC suffix, a quoted comma, a bad number, a bad
# time, an impossible date, a short row, an extra field, a blank line, a repeated header,
# and a file with only its header.
DIRTY = [
    (1, "a.csv", HEADER),
    (2, "a.csv", "2024-05-01 10:00:00,view,1,10,tech.phone,acme,9.5,7,s1"),
    (3, "a.csv", "2024-05-01 10:00:01 UTC,cart,1,10,tech.phone,\"acme, inc\",9.5,7,s1"),
    (4, "a.csv", "2024-05-01 10:00:02,view,x1,10,tech.phone,acme,free,7,s1"),
    (5, "a.csv", "n/a UTC,view,2,10,,,3,7,s2"),
    (6, "a.csv", "2024-02-30 10:00:00,view,2,10,home,,3,7,s2"),
    (7, "a.csv", "2024-05-01 11:00:00,purchase,2,10"),
    (8, "a.csv", "2024-05-01 12:00:00,view,3,10,home, Acme ,4.0,99999999999,s3,extra"),
    (9, "a.csv", ""),
    (10, "a.csv", HEADER),
    (11, "a.csv", "2024-05-01 12:00:00,view,99999999999999999999,10,home,b,1e2,8,s4"),
    (20, "b.csv", HEADER),
    (30, "c.csv", "2024-05-02 00:00:00,view,4,10,home,b,1.0,8,s5"),
]


def lines_df(spark, rows=DIRTY):
    return spark.createDataFrame(
        [(i, f, dt.datetime(2024, 5, 1), line) for i, f, line in rows],
        "line_id long, source_file string, arrived_at timestamp, line string")


def _python_parse(line):
    """An independent reading of one line with the csv module."""
    fields = next(csv.reader(io.StringIO(line)))
    fields = (fields + [None] * 9)[:9]
    fields = [None if f == "" else f for f in fields]

    def integer(v):
        if v is None or not re.fullmatch(r"[+-]?\d+", v):
            return None
        x = int(v)
        return x if -2**63 <= x < 2**63 else None

    def number(v):
        if v is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
            return None
        return float(v)

    def time(v):
        if v is None or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?", v):
            return None
        try:
            return dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    t, et, p, c, code, brand, price, u, s = fields
    return (time(t), et, integer(p), integer(c), code, brand, number(price), integer(u), s)


def test_csv_reader_keeps_bad_rows(spark, scratch):
    path = f"{scratch}/events.csv"
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        f.write("2024-05-01 10:00:00,view,1,10,tech.phone,acme,9.5,7,s1\n")
        f.write("2024-05-01 10:00:00,view,1,10,tech.phone,acme,free,7,s1\n")
    rows = read_events_csv(spark, path, corrupt_column="_corrupt").collect()
    assert len(rows) == 2
    assert rows[1].price is None and rows[1]._corrupt is not None


def test_untyped_columns_are_coerced(spark):
    rows = [("2024-05-01 10:00:00", "1", "10", "7"), ("soon", "x1", None, "")]
    df = spark.createDataFrame(rows, "event_time string, product_id string, category_id string, user_id string")
    typed = normalize_events(df)
    assert [kind for _, kind in typed.dtypes] == ["timestamp", "bigint", "bigint", "bigint"]
    first, second = typed.withColumn("event_time", typed.event_time.cast("string")).collect()
    assert tuple(first) == ("2024-05-01 10:00:00", 1, 10, 7)
    assert tuple(second) == (None, None, None, None)


def test_existing_table_is_left_alone(spark, scratch):
    for n in (3, 5):
        write_if_absent(spark.range(n), f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 3
