"""Projections, filters and de-duplication of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (code_level, first_row, main_category, missing_text,
                                         ordered, present_text, top_k, unit_hash)
from cartwheel.sources.events import EVENT_COLUMNS, EVENT_SCHEMA

DUPLICATE_KEYS = ["event_time", "event_type", "product_id", "user_id"]
# Attributes that other events with the same id can supply, and that id.
ATTRIBUTE_KEYS = {"category_code": "category_id", "brand": "product_id"}


def normalize_events(df: DataFrame) -> DataFrame:
    """Coerce the time and id columns to their types; text that does not parse becomes NULL."""
    out = df
    if dict(df.dtypes).get("event_time") == "string":
        out = out.withColumn("event_time", F.try_to_timestamp("event_time"))
    for c in ("product_id", "category_id", "user_id"):
        if dict(df.dtypes).get(c) != "bigint":
            out = out.withColumn(c, F.col(c).try_cast("bigint"))
    return out


def drop_missing(df: DataFrame, column: str = "category_code", invert: bool = False) -> DataFrame:
    """Drop rows whose value is missing (NULL, NaN, or the text NaN); ``invert`` keeps only those."""
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        miss = missing_text(column)
    elif dtype in ("double", "float"):
        miss = F.col(column).isNull() | F.isnan(column)
    else:
        miss = F.col(column).isNull()
    return df.filter(miss) if invert else df.filter(~miss)


def missing_category_events(events: DataFrame) -> DataFrame:
    """Events whose category code is NULL or the text NaN: the rows segmentation leaves out."""
    return drop_missing(events, "category_code", invert=True)


def split_category(events: DataFrame) -> DataFrame:
    """Coded events with the code replaced by its first three levels.

    Absent levels are NULL, an empty piece stays '', deeper levels are dropped.
    """
    coded = events.filter(present_text("category_code"))
    cols = []
    for c in events.columns:
        if c == "category_code":
            cols += [code_level(c, 0).alias("main_category"),
                     code_level(c, 1).alias("sub_category_1"),
                     code_level(c, 2).alias("sub_category_2")]
        else:
            cols.append(F.col(c))
    return coded.select(*cols)


def filter_events(events: DataFrame, types=("view",), categories=None,
                  exclude_types=()) -> DataFrame:
    """Keep events by type and by main category (exact, case- and space-sensitive).

    Rows with a NULL type are dropped; with ``categories`` given, so are rows without a code.
    """
    cond = F.col("event_type").isNotNull()
    if types:
        cond &= F.col("event_type").isin(list(types))
    if exclude_types:
        cond &= ~F.col("event_type").isin(list(exclude_types))
    if categories is not None:
        cond &= present_text("category_code") & main_category("category_code").isin(list(categories))
    return events.filter(cond)


def zero_price_events(events: DataFrame) -> DataFrame:
    """Events shown at a price of exactly zero (NULL, NaN and negative prices are not)."""
    return events.filter(F.col("price") == 0.0)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (time, type, product, user), NULL equal to NULL.

    The kept row is the smallest in category id, code, brand, price, session (NULLs last).
    Written as an aggregate of ``min(struct)``, which combines on the map side, so a hot
    product or user does not pile up in one task.
    """
    rest = [c for c in EVENT_COLUMNS if c not in DUPLICATE_KEYS]
    picked = events.groupBy(*DUPLICATE_KEYS).agg(first_row(rest).alias("_r"))
    return picked.select(*[F.col(c) if c in DUPLICATE_KEYS else F.col(f"_r.{c}").alias(c)
                           for c in EVENT_COLUMNS])


def usual_attributes(events: DataFrame) -> DataFrame:
    """The most frequent category code of each category id and brand of each product.

    Returns ``attribute`` (``category_code`` or ``brand``), ``id`` and ``value``.  Missing values
    do not count, repeated rows do, and ties go to the smallest value by bytes.  Both attributes
    are counted in one pass over the log.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(key).alias("id"), F.col(name).alias("value"))
        for name, key in ATTRIBUTE_KEYS.items()])).alias("pair")
    counts = (events.select(pairs).select("pair.*").filter(F.col("id").isNotNull() & present_text("value"))
              .groupBy("attribute", "id", "value").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct(-F.col("n"), "value")).alias("best")
    return counts.groupBy("attribute", "id").agg(best).select("attribute", "id", "best.value")


def fill_missing_attributes(events: DataFrame, usual: DataFrame) -> DataFrame:
    """Fill missing category codes and brands with those that ``usual_attributes`` returns.

    A value that is present stays as it is.  One whose id is NULL or has no usual value becomes
    NULL.  Rows and all other columns are unchanged.
    """
    filled = events
    for name, key in ATTRIBUTE_KEYS.items():
        known = usual.filter(F.col("attribute") == name).select(
            F.col("id").alias(key), F.col("value").alias(f"_usual_{name}"))
        filled = filled.join(known, key, "left").withColumn(
            name, F.when(present_text(name), F.col(name)).otherwise(F.col(f"_usual_{name}")))
    return filled.select(*events.columns)


def cap_session_carts(events: DataFrame) -> DataFrame:
    """At most one cart event per (product, user, session); other types pass unchanged.

    Rows with a NULL type are dropped.  NULL keys form groups of their own.  The kept cart is
    the earliest, ties settled by the remaining columns in schema order.
    """
    typed = events.filter(F.col("event_type").isNotNull())
    others = typed.filter(F.col("event_type") != "cart")
    return others.select(*EVENT_COLUMNS).unionByName(first_carts(typed.filter(F.col("event_type") == "cart")))


def first_carts(carts: DataFrame) -> DataFrame:
    """The earliest cart event of each product, user and session, as ``cap_session_carts`` keeps it."""
    keys = ["product_id", "user_id", "user_session"]
    # keys are the same in the whole group, so the order needs no second copy of them
    rest = [c for c in EVENT_COLUMNS if c not in keys]
    kept = carts.groupBy(*keys).agg(first_row(rest).alias("_r"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in EVENT_COLUMNS])


def write_capped_events(events: DataFrame, path: str) -> DataFrame:
    """The result of ``cap_session_carts``, written in one pass over the log and read back.

    The pass writes carts and other events into folders of their own.  Only the carts, a small
    part of the log, are then read again and capped.  ``path`` must not exist yet.
    """
    spark = events.sparkSession
    typed = events.filter(F.col("event_type").isNotNull()).select(*EVENT_COLUMNS)
    (typed.withColumn("is_cart", F.col("event_type") == "cart").write.mode("errorifexists")
     .partitionBy("is_cart").parquet(f"{path}/split"))
    split = spark.read.schema(typed.schema.add("is_cart", "boolean")).parquet(f"{path}/split")
    first_carts(split.filter("is_cart")).write.mode("errorifexists").parquet(f"{path}/carts")
    carts = spark.read.schema(EVENT_SCHEMA).parquet(f"{path}/carts")
    return split.filter("NOT is_cart").select(*EVENT_COLUMNS).unionByName(carts)


def number_within(df: DataFrame, group: str, order: list, out: str = "seq",
                  slice_micros: int = 3_600_000_000) -> DataFrame:
    """Number each group's rows from 1 in ``order`` (whose first key is ``event_time``).

    A window over a whole group would sort a very active key (a crawler account) in one
    task.  Instead rows are cut into time slices (hours by default): each (group, slice) is
    numbered on its own and shifted by the row count of the group's earlier slices, taken
    from a small per-(group, slice) count table.  Rows without a time form the last slice.
    """
    from pyspark.sql import Window
    sliced = df.withColumn("_slice", F.floor(F.unix_micros("event_time") / F.lit(slice_micros)))
    local = sliced.withColumn(
        "_n", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy(F.col("_slice").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(group).alias("_g"), F.col("_slice").alias("_s"),
                            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # the slice of rows without a time is NULL, so the keys are matched NULL-safely
    cond = (local[group] == offsets["_g"]) & local["_slice"].eqNullSafe(offsets["_s"])
    numbered = local.join(offsets, cond, "left")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_n")).cast("int")).drop(
        "_slice", "_n", "_offset", "_g", "_s")


def user_timeline(events: DataFrame, users: DataFrame) -> DataFrame:
    """The events of the given users, numbered per user from 1 in time order.

    Order: time, product, type, session, ascending with NULLs last.  ``users`` needs only a
    ``user_id`` column; it is reduced to distinct ids before the semi join.
    """
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    mine = events.join(ids, "user_id", "left_semi").select(
        "user_id", "event_time", "product_id", "event_type", "user_session")
    order = ordered([("event_time", "asc"), ("product_id", "asc"), ("event_type", "asc"),
                     ("user_session", "asc")])
    numbered = number_within(mine, "user_id", order)
    return numbered.select("user_id", "seq", "event_time", "product_id", "event_type",
                           "user_session")


def first_events(events: DataFrame, n: int = 10_000) -> DataFrame:
    """The first n events by time, then by the other columns in schema order (NULLs last).

    Row counts per second tell where the first n events end, so only those seconds are sorted,
    not n rows of every partition.  With fewer than n timed events all rows are sorted.
    """
    from pyspark.sql import Window
    order = ordered([(c, "asc") for c in EVENT_COLUMNS])
    seconds = (events.filter(F.col("event_time").isNotNull())
               .groupBy(F.date_trunc("second", "event_time").alias("second"))
               .agg(F.count(F.lit(1)).alias("size")).orderBy("second").limit(n))
    running = F.sum("size").over(Window.orderBy("second"))  # over n rows at most
    last = (seconds.select("second", running.alias("rows")).filter(F.col("rows") >= n)
            .select(F.min("second")).scalar())
    early = F.col("event_time") < last + F.expr("INTERVAL 1 SECOND")
    return events.filter(last.isNull() | early).orderBy(*order).limit(n)


def head_rows(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first n rows by ``order_by`` (column names or sort expressions), NULLs last."""
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*order).limit(n)


def sample_keys(df: DataFrame, key: str = "user_id", n: int = 3, seed: int = 42) -> DataFrame:
    """Exactly n distinct non-NULL keys, chosen by a seeded md5 hash of the key.

    Returns ``rank, <key>, h``.  The choice depends only on the key values.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    hashed = keys.withColumn("h", unit_hash(seed, key))
    picked = top_k(hashed, n, [F.col("h").asc(), F.col(key).asc()])
    return picked.select(F.col("rank").cast("int"), key, "h")
