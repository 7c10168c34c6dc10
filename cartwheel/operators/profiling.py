"""Profiling and data-quality reports over the event log.

Each report is one aggregate plan; several counts share one scan wherever they can.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (clean_number, code_level, count_if, dots, first_row,
                                         main_category, missing_text, ordered, present_text,
                                         top_k, day_of, hour_number)
from cartwheel.operators.cleaning import DUPLICATE_KEYS
from cartwheel.sources.events import EVENT_COLUMNS, EVENT_SCHEMA


def _metrics(row_df: DataFrame, names) -> DataFrame:
    """Turn a one-row DataFrame into (metric, value) rows."""
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {stacked}) as (metric, value)")


def distinct_counts(df: DataFrame, cols, count_null: bool = False) -> DataFrame:
    """Exact distinct values per column in one aggregate; NULL counts as a value if asked."""
    aggs = []
    for c in cols:
        n = F.count_distinct(c)
        if count_null:
            n = n + F.max(F.col(c).isNull().cast("int"))
        aggs.append(n.cast("long").alias(c))
    return df.agg(*aggs)


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column, rows that are NULL; plus NaN for doubles and the text NaN for strings."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            miss = c.isNull() | F.isnan(c)
        elif f.dataType.typeName() == "string":
            miss = missing_text(c)
        else:
            miss = c.isNull()
        aggs.append(count_if(miss).alias(f.name))
    return df.agg(*aggs)


def profile_event_log(events: DataFrame) -> DataFrame:
    """The data-quality audit as (metric, value) rows.

    Four plans, one per group of metrics: plain counts (one scan), distinct counts (one
    aggregate), the de-duplicated size, and the two dependency checks.
    """
    plain_names = ["rows"] + [f"missing_{c}" for c in EVENT_COLUMNS] + ["zero_price_rows"]
    plain = events.agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_if(_missing(c)).alias(f"missing_{c}") for c in EVENT_COLUMNS],
        count_if(F.col("price") == 0.0).alias("zero_price_rows"))
    distinct_map = {"distinct_users": "user_id", "distinct_products": "product_id",
                    "distinct_category_ids": "category_id",
                    "distinct_category_codes": "category_code",
                    "distinct_brands": "brand", "distinct_sessions": "user_session"}
    distinct = events.agg(*[F.count_distinct(c).alias(n) for n, c in distinct_map.items()])
    deduped = (events.select(*DUPLICATE_KEYS).distinct()
               .agg(F.count(F.lit(1)).alias("rows_after_dedupe")))
    several_codes = (events.filter(F.col("category_id").isNotNull())
                     .groupBy("category_id").agg(F.count_distinct("category_code").alias("n"))
                     .agg(count_if(F.col("n") > 1).alias("categories_with_several_codes")))
    several_cats = (events.filter(F.col("product_id").isNotNull())
                    .groupBy("product_id").agg(F.count_distinct("category_id").alias("n"))
                    .agg(count_if(F.col("n") > 1).alias("products_with_several_categories")))
    parts = [
        _metrics(plain, plain_names),
        _metrics(distinct, list(distinct_map)),
        _metrics(deduped, ["rows_after_dedupe"]),
        _metrics(several_codes, ["categories_with_several_codes"]),
        _metrics(several_cats, ["products_with_several_categories"]),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("metric", F.col("value").cast("long"))


def _missing(c: str) -> F.Column:
    dtype = {f.name: f.dataType.typeName() for f in EVENT_SCHEMA.fields}[c]
    if dtype == "double":
        return F.col(c).isNull() | F.isnan(c)
    if dtype == "string":
        return missing_text(c)
    return F.col(c).isNull()


def duplicate_report(events: DataFrame) -> DataFrame:
    """Rows before and after removing duplicates on (time, type, product, user)."""
    per_key = events.groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("rows_after_dedupe"))


def category_frequency(events: DataFrame) -> DataFrame:
    """Events per (category id, code) pair; NULL is a value of its own in either column."""
    return events.groupBy("category_id", "category_code").agg(
        F.count(F.lit(1)).alias("events"))


DEPENDENCY_CHECKS = (("category_id", "category_code"), ("product_id", "category_id"))


def dependency_violations(events: DataFrame, checks=DEPENDENCY_CHECKS) -> DataFrame:
    """Keys with two or more distinct non-NULL dependents, for each (key, dependent) check.

    By default: category id -> code and product -> category id.  ``dependent_values`` are
    the distinct values as text, sorted by bytes.
    """
    def check(name, key, dep):
        pairs = (events.filter(F.col(key).isNotNull() & F.col(dep).isNotNull())
                 .select(key, dep).distinct())  # distinct pairs, combined map-side
        per_key = pairs.groupBy(key).agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.sort_array(F.collect_list(F.col(dep).cast("string"))).alias("dependent_values"))
        return per_key.filter(F.col("distinct_values") >= 2).select(
            F.lit(name).alias("check"), F.col(key).alias("key_value"),
            "distinct_values", "dependent_values")
    return reduce(DataFrame.unionByName, [check(f"{k}->{d}", k, d) for k, d in checks])


def multi_category_products(events: DataFrame, more_than: int = 2) -> DataFrame:
    """Products with more than ``more_than`` distinct category ids, with the ids and codes."""
    p = events.filter(F.col("product_id").isNotNull())
    ids = (p.filter(F.col("category_id").isNotNull()).select("product_id", "category_id").distinct()
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_categories"),
                                      F.sort_array(F.collect_list("category_id")).alias("category_ids"))
           .filter(F.col("n_categories") > more_than))
    codes = (p.filter(F.col("category_code").isNotNull())
             .select("product_id", "category_code").distinct()
             .groupBy("product_id").agg(
                 F.sort_array(F.collect_list("category_code")).alias("category_codes")))
    out = ids.join(codes, "product_id", "left")
    return out.select("product_id", "n_categories", "category_ids",
                      F.coalesce("category_codes", F.array().cast("array<string>"))
                      .alias("category_codes"))


def single_category_products(events: DataFrame) -> DataFrame:
    """How many products carry exactly one distinct non-NULL category id."""
    per = (events.filter(F.col("product_id").isNotNull() & F.col("category_id").isNotNull())
           .select("product_id", "category_id").distinct()
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    return per.agg(count_if(F.col("n") == 1).alias("n_products"))


def coded_category_count(events: DataFrame) -> DataFrame:
    """Category ids whose representative (earliest) row has a code, and all category ids.

    The first columns up to the code settle which code comes first.  The log is reduced to the
    earliest time of each combination of the others, so that no task sorts its part of the log.
    """
    order = EVENT_COLUMNS[:EVENT_COLUMNS.index("category_code") + 1]
    earliest = (events.filter(F.col("category_id").isNotNull())
                .groupBy(*order[1:]).agg(F.min("event_time").alias("event_time")))
    rep = earliest.groupBy("category_id").agg(first_row(order).alias("_r"))
    return rep.agg(count_if(present_text("_r.category_code")).alias("n_categories"),
                   F.count(F.lit(1)).alias("n_ids"))


def category_coverage(events: DataFrame) -> DataFrame:
    """Rows in total, with a code, with a second level and with a third level."""
    coded = present_text("category_code")
    n_dots = dots("category_code")
    return events.agg(F.count(F.lit(1)).alias("rows"),
                      count_if(coded).alias("with_code"),
                      count_if(coded & (n_dots >= 1)).alias("with_second_level"),
                      count_if(coded & (n_dots >= 2)).alias("with_third_level"))


def user_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """For the given users, events per (user, product, type, session)."""
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    mine = events.join(ids, "user_id", "left_semi")
    return mine.groupBy("user_id", "product_id", "event_type", "user_session").agg(
        F.count(F.lit(1)).alias("events"))


def _with_share(counts: DataFrame) -> DataFrame:
    total = counts.select(F.sum("events")).scalar()
    return counts.withColumn("share", F.col("events") / total)


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and share of each event type; NULL is its own type."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return _with_share(counts)


def top_brands(events: DataFrame, k: int = 10, compat: bool = False) -> DataFrame:
    """Brands ranked by events with a non-NULL product id; missing brands left out.

    ``compat=True`` keeps NULL (but not the text NaN) as a brand of its own.
    """
    rows = events.filter(F.col("product_id").isNotNull())
    rows = rows.filter(F.col("brand").isNull() | present_text("brand")) if compat \
        else rows.filter(present_text("brand"))
    counts = rows.groupBy("brand").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k(counts, k, ordered([("events", "desc"), ("brand", "asc")]))
    return ranked.select(F.col("rank").cast("int"), "brand", "events")


def _coded_rows(events: DataFrame, compat: bool) -> DataFrame:
    """Rows with a product and a code; ``compat=True`` keeps NULL codes as a group of their own."""
    code = F.col("category_code")
    keep = (code.isNull() | (code != "NaN")) if compat else present_text("category_code")
    return events.filter(F.col("product_id").isNotNull() & keep)


def main_category_distribution(events: DataFrame, compat: bool = False) -> DataFrame:
    """Events per main category among coded rows with a product, and the share of each."""
    rows = _coded_rows(events, compat)
    counts = rows.groupBy(main_category("category_code").alias("main_category")).agg(
        F.count(F.lit(1)).alias("events"))
    return _with_share(counts)


def top_subcategories(events: DataFrame, k: int = 20, compat: bool = False) -> DataFrame:
    """Second-level names ranked by events; equal names under different parents merge."""
    rows = _coded_rows(events, compat)
    rows = rows.filter(F.col("category_code").isNull() | (dots("category_code") >= 1))
    counts = rows.groupBy(code_level("category_code", 1).alias("sub_category_1")).agg(
        F.count(F.lit(1)).alias("events"))
    ranked = top_k(counts, k, ordered([("events", "desc"), ("sub_category_1", "asc")]))
    return ranked.select(F.col("rank").cast("int"), "sub_category_1", "events")


def price_edges(events: DataFrame, steps: int = 98) -> list[float]:
    """The bucket edges: ``trunc(i/steps * M)`` for i = 0..steps, then +infinity.

    M is the largest price ignoring NULL and NaN.  Repeated edges are removed.  Only that one
    number reaches the driver; the edges go back into the plan as literals.
    """
    m = events.agg(F.max(clean_number("price"))).first()[0]
    if m is None:
        return [float("inf")]
    edges = []
    for i in range(steps + 1):
        e = float(math.trunc(i / steps * m))
        if not edges or e != edges[-1]:
            edges.append(e)
    return sorted(set(edges)) + [float("inf")]


def bucket_prices(events: DataFrame, steps: int = 98, edges_from: DataFrame | None = None) -> DataFrame:
    """Add ``bucket`` and ``bucket_low``: edge_j <= price < edge_j+1, closed on the left.

    NULL, NaN and negative prices (below the first edge) get NULL.  The edges come from
    ``edges_from`` (default: the same table), so a filtered report can keep the full table's
    edges.
    """
    edges = price_edges(edges_from if edges_from is not None else events, steps)
    p = F.col("price")
    idx = _bucket_search(p, edges, 0, len(edges) - 1)
    valid = p.isNotNull() & ~F.isnan(p) & (p >= F.lit(edges[0]))
    low = F.element_at(F.array(*[F.lit(e) for e in edges]), idx + 1)
    return events.withColumn("bucket", F.when(valid, idx).cast("int")).withColumn(
        "bucket_low", F.when(valid, low))


def _bucket_search(p, edges, lo, hi):
    """The j in [lo, hi) with edges[j] <= p < edges[j+1], as a balanced tree of comparisons.

    About log2(len(edges)) comparisons per row, all in generated code.
    """
    if hi - lo <= 1:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(p < F.lit(edges[mid]), _bucket_search(p, edges, lo, mid)).otherwise(
        _bucket_search(p, edges, mid, hi))


def price_histogram(events: DataFrame, steps: int = 98) -> DataFrame:
    """Events per (bucket, priced); priced is 0 for a zero or NULL price, else 1."""
    b = bucket_prices(events, steps)
    priced = F.when(F.col("price").isNull() | (F.col("price") == 0.0), 0).otherwise(1)
    return b.groupBy("bucket", "bucket_low", priced.alias("priced")).agg(
        F.count(F.lit(1)).alias("events"))


def price_histogram_by_type(events: DataFrame, exclude=("view",), steps: int = 98) -> DataFrame:
    """Events per (bucket, type), leaving out some types but keeping the full table's edges."""
    kept = events.filter(F.col("event_type").isNull() | ~F.col("event_type").isin(list(exclude)))
    b = bucket_prices(kept, steps, edges_from=events)
    return b.groupBy("bucket", "bucket_low", "event_type").agg(F.count(F.lit(1)).alias("events"))


def daily_sessions(events: DataFrame) -> DataFrame:
    """Distinct non-NULL sessions per UTC day; a session spanning midnight counts on both days."""
    pairs = (events.filter(F.col("event_time").isNotNull())
             .select(day_of("event_time").alias("day"), "user_session"))
    per_day = pairs.distinct()
    return per_day.groupBy("day").agg(F.count("user_session").alias("sessions"))


def interaction_counts(events: DataFrame, compat: bool = False) -> DataFrame:
    """Undecayed views, carts and purchases per (user, product), 0 when absent.

    ``compat=True`` gives NULL instead of 0 for an absent type.
    """
    rows = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())

    def n(t):
        c = count_if(F.col("event_type") == t)
        return F.when(c > 0, c) if compat else c
    return rows.groupBy("user_id", "product_id").agg(
        n("view").alias("views"), n("cart").alias("carts"), n("purchase").alias("purchases"))


def session_durations(events: DataFrame) -> DataFrame:
    """Per UTC day on which sessions start: their number and how long they last.

    A session is a non-NULL session id; its duration runs from its first to its last timed
    event, in seconds.  Sessions are reduced by id first (map-side), then grouped by the day
    of their first event.
    """
    timed = events.filter(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
    per = timed.groupBy("user_session").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_events"))
    seconds = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)
    return per.groupBy(day_of("_first").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(seconds).alias("mean_duration_sec"),
        F.max(seconds).alias("max_duration_sec"),
        count_if(F.col("_events") == 1).alias("single_event_sessions"))


def purchase_paths(events: DataFrame) -> DataFrame:
    """Whether purchases were preceded by a view or a cart of the same product by the same user.

    Over (user, product) pairs with a timed purchase: how many had a view, a cart, both or
    neither at or before their first purchase.  One aggregate per pair, then one row.
    """
    t = F.col("event_type")
    pairs = (events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                           & F.col("event_time").isNotNull())
             .groupBy("user_id", "product_id")
             .agg(F.min(F.when(t == "purchase", F.col("event_time"))).alias("_buy"),
                  F.min(F.when(t == "view", F.col("event_time"))).alias("_view"),
                  F.min(F.when(t == "cart", F.col("event_time"))).alias("_cart")))
    bought = pairs.filter(F.col("_buy").isNotNull())
    viewed = F.coalesce(F.col("_view") <= F.col("_buy"), F.lit(False))
    carted = F.coalesce(F.col("_cart") <= F.col("_buy"), F.lit(False))
    return bought.agg(F.count(F.lit(1)).alias("purchased_pairs"),
                      count_if(viewed).alias("viewed_before"),
                      count_if(carted).alias("carted_before"),
                      count_if(viewed & carted).alias("viewed_and_carted"),
                      count_if(~viewed & ~carted).alias("neither"))


def session_duration(events: DataFrame) -> DataFrame:
    """Mean seconds from first to last event of the sessions that start on each UTC day."""
    spans = (events.filter("user_session IS NOT NULL AND event_time IS NOT NULL")
             .groupBy("user_session")
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    seconds = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(1e6)
    return spans.groupBy(day_of("first").alias("day")).agg(F.avg(seconds).alias("mean_seconds"))


def outlier_users(events: DataFrame) -> DataFrame:
    """How busy each user's busiest day was, to find crawlers and other accounts that never sleep.

    Returns ``user_id``, ``busiest_hours`` (most clock hours with a view on one UTC day),
    ``busiest_products`` (most distinct products viewed on one day) and ``all_day``, whether a day
    has views in all 24 hours.  Hours are bits of one number, so an account with a large part of
    the log shrinks to a row for each day and product before anything is grouped by user.
    """
    views = events.filter("event_type = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL")
    hour = F.pmod(hour_number("event_time"), F.lit(24)).cast("int")
    seen = (views.groupBy("user_id", day_of("event_time").alias("day"), "product_id")
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours")))
    days = seen.groupBy("user_id", "day").agg(F.bit_count(F.bit_or("hours")).alias("hours"),
                                              F.count("product_id").alias("products"))
    return (days.groupBy("user_id")
            .agg(F.max("hours").cast("int").alias("busiest_hours"), F.max("products").alias("busiest_products"))
            .withColumn("all_day", F.col("busiest_hours") == 24))
