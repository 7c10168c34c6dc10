"""Product, category and user features, relative prices and smoothed conversion rates.

Inputs are cart-capped events (see ``cleaning.cap_session_carts``) unless a function says
otherwise.  Aggregates run on the map side first; joins are equi-joins on ids that adaptive
execution may turn into broadcasts once it has measured the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import (clean_number, clip, count_if, first_row, main_category,
                                         ordered, present_text, ratio_or_null, ratio_or_numerator,
                                         smooth, top_k)
from cartwheel.operators.cleaning import cap_session_carts
from cartwheel.sources.events import EVENT_COLUMNS
from cartwheel.storage import storage_root

RATES = ["purchase_per_view", "cart_per_view", "purchase_per_cart"]
FUNNEL = ["views", "carts", "purchases"]


def _funnel_aggs():
    t = F.col("event_type")
    return [count_if(t == "view").alias("views"), count_if(t == "cart").alias("carts"),
            count_if(t == "purchase").alias("purchases")]


def _shop_rates(df: DataFrame) -> DataFrame:
    """Per-view rates NULL without views; the per-cart rate equals purchases without carts."""
    return df.withColumns({
        "purchase_per_view": ratio_or_null("purchases", "views"),
        "cart_per_view": ratio_or_null("carts", "views"),
        "purchase_per_cart": ratio_or_numerator("purchases", "carts"),
    })


def _product_aggregate(capped: DataFrame) -> DataFrame:
    """One row per product with its representative (earliest) row kept as ``_rep``."""
    return _products_from_pairs(_pair_aggregate(capped))


def _pair_aggregate(capped: DataFrame) -> DataFrame:
    """One row per (category id, product id), NULL keys included: the only scan of the log.

    Carries the pair's earliest row up to its price, funnel counts, price sum and count (NaN and
    NULL left out) and first/last time, which is enough to derive products, categories and the
    shop-wide priors without reading the events again.  Events that differ only in time, user and
    session are summed up first, so that no task sorts its part of the log.
    """
    price, rows, kind = clean_number("price"), F.col("_rows"), F.col("event_type")
    order = EVENT_COLUMNS[:EVENT_COLUMNS.index("price") + 1]
    alike = capped.groupBy(*order[1:]).agg(
        F.min("event_time").alias("event_time"), F.max("event_time").alias("last_date"),
        F.count(F.lit(1)).alias("_rows"), F.sum(price).alias("_price_sum"), F.count(price).alias("_price_n"))
    funnel = [F.sum(F.when(kind == name, rows).otherwise(0)).alias(f"{name}s") for name in ("view", "cart", "purchase")]
    return alike.groupBy("category_id", "product_id").agg(
        first_row(order).alias("_rep"), *funnel,
        F.sum("_price_sum").alias("_price_sum"), F.sum("_price_n").alias("_price_n"),
        F.min("event_time").alias("first_date"), F.max("last_date").alias("last_date"))


def _products_from_pairs(pairs: DataFrame) -> DataFrame:
    """The per-product aggregate (as :func:`_product_aggregate`) from pair rows."""
    return (pairs.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.min("_rep").alias("_rep"), *[F.sum(c).cast("long").alias(c) for c in FUNNEL],
                 ratio_or_null(F.sum("_price_sum"), F.sum("_price_n")).alias("price"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def _categories_from_pairs(pairs: DataFrame, per_product: DataFrame, compat: bool) -> DataFrame:
    cats = pairs.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min("_rep").alias("_rep"), F.count("product_id").alias("number_of_products"),
        *[F.sum(c).cast("long").alias(c) for c in FUNNEL])
    return _finish_categories(cats, per_product, compat)


def _priors_from_pairs(pairs: DataFrame) -> DataFrame:
    f = pairs.agg(*[F.sum(c).cast("long").alias(c) for c in FUNNEL])
    return f.withColumns({"purchase_per_view": ratio_or_null("purchases", "views"),
                          "cart_per_view": ratio_or_null("carts", "views"),
                          "purchase_per_cart": ratio_or_null("purchases", "carts")})


PRODUCT_COLUMNS = ["product_id", "category_id", "category_code", "views", "carts", "purchases",
                   "price", "first_date", "last_date"] + RATES


def product_features(capped: DataFrame, aggregate: DataFrame | None = None) -> DataFrame:
    """Per product: category from its earliest row, funnel, mean price, first/last time, rates.

    ``aggregate`` may pass a materialised ``_product_aggregate`` of the same events.
    """
    agg = aggregate if aggregate is not None else _product_aggregate(capped)
    out = agg.select("product_id", F.col("_rep.category_id").alias("category_id"),
                     F.col("_rep.category_code").alias("category_code"), *FUNNEL, "price",
                     "first_date", "last_date")
    return _shop_rates(out)


CATEGORY_COLUMNS = ["category_id", "category_code", "number_of_products"] + FUNNEL + RATES + [
    "average_price"]


def category_features(capped: DataFrame, compat: bool = False,
                      product_aggregate: DataFrame | None = None) -> DataFrame:
    """Per category id: code of its earliest row, products, funnel, rates, mean product price.

    ``average_price`` averages, over the products whose representative row has this
    category, that row's price.  Events are first reduced to (category, product) pairs, so
    a best-selling product is combined on the map side.  ``compat=True`` keeps only
    categories that hold some product's representative row (an inner join).
    """
    pairs = _pair_aggregate(capped.filter(F.col("category_id").isNotNull()))
    cats = pairs.groupBy("category_id").agg(
        F.min("_rep").alias("_rep"), F.count("product_id").alias("number_of_products"),
        *[F.sum(c).cast("long").alias(c) for c in FUNNEL])
    per_product = product_aggregate if product_aggregate is not None else _product_aggregate(capped)
    return _finish_categories(cats, per_product, compat)


def _finish_categories(cats: DataFrame, per_product: DataFrame, compat: bool) -> DataFrame:
    """Attach the mean representative-row price of each category's products, and rates."""
    rep_prices = (per_product
                  .filter(F.col("_rep.category_id").isNotNull())
                  .groupBy(F.col("_rep.category_id").alias("category_id"))
                  .agg(F.avg(clean_number("_rep.price")).alias("average_price"),
                       F.count(F.lit(1)).alias("_reps")))
    out = cats.join(rep_prices, "category_id", "inner" if compat else "left")
    out = out.select("category_id", F.col("_rep.category_code").alias("category_code"),
                     "number_of_products", *FUNNEL, "average_price")
    return _shop_rates(out).select(*CATEGORY_COLUMNS)


def global_rates(capped: DataFrame) -> DataFrame:
    """Shop-wide funnel and rates in one row; each rate NULL when its denominator is 0."""
    f = capped.agg(*_funnel_aggs())
    return f.withColumns({"purchase_per_view": ratio_or_null("purchases", "views"),
                          "cart_per_view": ratio_or_null("carts", "views"),
                          "purchase_per_cart": ratio_or_null("purchases", "carts")})


QUARTILES = {0.25: "q25", 0.5: "median", 0.75: "q75"}


def _near_quartiles(priced: DataFrame, accuracy: int) -> DataFrame:
    """How many products have each price near a quartile of their category.

    One row per category, quartile (``share``) and price, with ``products`` and the category's
    ``n``.  All prices below the neighbourhood are one row with a NULL price; those above are
    left out.
    """
    margin = 4 / accuracy  # the sketch errs by a quarter of it at most
    bounds = [edge for share in QUARTILES for edge in (share - margin, share + margin)]
    sketch = priced.groupBy("category_id").agg(
        F.percentile_approx("price", bounds, accuracy).alias("_at"), F.count(F.lit(1)).alias("n"))
    near = F.explode(F.array(*[
        F.struct(F.lit(share).alias("share"), F.get("_at", F.lit(2 * i)).alias("low"),
                 F.get("_at", F.lit(2 * i + 1)).alias("high")) for i, share in enumerate(QUARTILES)])).alias("near")
    return (priced.select("category_id", "price").join(sketch, "category_id")
            .select("category_id", "n", "price", near).filter(F.col("price") <= F.col("near.high"))
            .groupBy("category_id", "n", F.col("near.share").alias("share"),
                     F.when(F.col("price") >= F.col("near.low"), F.col("price")).alias("price"))
            .agg(F.count(F.lit(1)).alias("products")))


def category_price_quartiles(products: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact quartiles of product mean prices per category: the value at position ceil(p*n).

    A quantile sketch brackets each quartile.  Prices below the bracket are only counted, on the
    map side, and those inside are ranked, so no task sorts more than about ``8 / accuracy`` of
    a category, however many products it holds.  ``products`` is read twice; pass a written
    table.  ``iqr = max(q75 - q25, 1)``; categories without a priced product are left out.
    """
    priced = products.filter(F.col("category_id").isNotNull() & F.col("price").isNotNull())
    upto = Window.partitionBy("category_id", "share").orderBy(F.col("price").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = _near_quartiles(priced, accuracy).withColumn("_rank", F.sum("products").over(upto))
    reached = F.col("_rank") >= F.ceil(F.col("n") * F.col("share"))
    q = ranked.groupBy("category_id").agg(
        *[F.min(F.when(reached & (F.col("share") == share), F.col("price"))).alias(name)
          for share, name in QUARTILES.items()], F.max("n").alias("n_products"))
    return _with_iqr(q)


def category_price_quartiles_approx(products: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles from Spark's bounded-memory quantile sketch (relative rank error 1/accuracy)."""
    priced = products.filter(F.col("category_id").isNotNull() & F.col("price").isNotNull())
    q = priced.groupBy("category_id").agg(
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_products"))
    q = q.select("category_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q75"), "n_products")
    return _with_iqr(q)


def _with_iqr(q: DataFrame) -> DataFrame:
    iqr = F.col("q75") - F.col("q25")
    return q.select("category_id", "q25", "median", "q75",
                    F.when(iqr < 1, F.lit(1.0)).otherwise(iqr).alias("iqr"),
                    F.col("n_products").cast("long"))


def relative_price(products: DataFrame, quartiles: DataFrame, compat: bool = False) -> DataFrame:
    """``(price - median) / iqr`` of the product's category, clipped to [-5, 5]; NULL stays NULL."""
    q = quartiles.select("category_id", "median", "iqr")
    joined = products.join(q, "category_id", "inner" if compat else "left")
    rel = clip((F.col("price") - F.col("median")) / F.col("iqr"), -5.0, 5.0)
    return joined.select("product_id", "category_id", "price", rel.alias("relative_price"))


def attach_relative_price(df: DataFrame, prices: DataFrame, compat: bool = False) -> DataFrame:
    """Add each row's product relative price; no row is dropped unless ``compat``."""
    r = prices.select("product_id", "relative_price")
    return df.join(r, "product_id", "inner" if compat else "left").select(
        *df.columns, "relative_price")


def enriched_events(capped: DataFrame, prices: DataFrame) -> DataFrame:
    """Every capped event with its product's relative price (NULL when unknown)."""
    return attach_relative_price(capped, prices)


USER_COLUMNS = ["user_id"] + FUNNEL + [
    "distinct_products_viewed", "distinct_products_carted", "distinct_products_purchased",
    "average_price_viewed", "average_price_purchased", "avg_relative_price_viewed",
    "avg_relative_price_purchased", "first_date", "last_date"] + RATES


def user_features(enriched: DataFrame) -> DataFrame:
    """Per user: funnel, distinct products per action, mean prices, activity span, rates.

    Events are reduced to (user, product) pairs first, which turns three distinct counts into
    conditional counts and keeps a heavy user's rows combined on the map side.
    """
    t = F.col("event_type")
    price = clean_number("price")
    rel = F.col("relative_price")

    def s(cond, v):
        return F.sum(F.when(cond, v))

    def n(cond, v):
        return F.count(F.when(cond, v))
    pairs = (enriched.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "product_id")
             .agg(*_funnel_aggs(),
                  s(t == "view", price).alias("pv_s"), n(t == "view", price).alias("pv_n"),
                  s(t == "purchase", price).alias("pp_s"), n(t == "purchase", price).alias("pp_n"),
                  s(t == "view", rel).alias("rv_s"), n(t == "view", rel).alias("rv_n"),
                  s(t == "purchase", rel).alias("rp_s"), n(t == "purchase", rel).alias("rp_n"),
                  F.min("event_time").alias("first_date"), F.max("event_time").alias("last_date")))
    has_p = F.col("product_id").isNotNull()
    users = pairs.groupBy("user_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in FUNNEL],
        count_if(has_p & (F.col("views") > 0)).alias("distinct_products_viewed"),
        count_if(has_p & (F.col("carts") > 0)).alias("distinct_products_carted"),
        count_if(has_p & (F.col("purchases") > 0)).alias("distinct_products_purchased"),
        *[F.sum(c).alias(c) for c in ("pv_s", "pp_s", "rv_s", "rp_s")],
        *[F.sum(c).alias(c) for c in ("pv_n", "pp_n", "rv_n", "rp_n")],
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    out = users.withColumns({
        "average_price_viewed": ratio_or_null("pv_s", "pv_n"),
        "average_price_purchased": ratio_or_null("pp_s", "pp_n"),
        "avg_relative_price_viewed": ratio_or_null("rv_s", "rv_n"),
        "avg_relative_price_purchased": ratio_or_null("rp_s", "rp_n"),
        "purchase_per_view": ratio_or_numerator("purchases", "views"),
        "cart_per_view": ratio_or_numerator("carts", "views"),
        "purchase_per_cart": ratio_or_numerator("purchases", "carts"),
    })
    return out.select(*USER_COLUMNS)


# Minimum supports for rate smoothing: (rate, support column, threshold).
CATEGORY_SMOOTHING = [("purchase_per_view", "views", 2000), ("cart_per_view", "views", 2000),
                      ("purchase_per_cart", "carts", 200)]
PRODUCT_SMOOTHING = [("purchase_per_view", "views", 1000), ("cart_per_view", "views", 1000),
                     ("purchase_per_cart", "carts", 100)]


def smooth_category_rates(categories: DataFrame, priors: DataFrame,
                          thresholds=CATEGORY_SMOOTHING, compat: bool = False) -> DataFrame:
    """Shrink category rates towards the shop-wide priors when support is low.

    ``priors`` is the one-row output of :func:`global_rates`; each prior enters as a scalar
    subquery, so no join is needed.
    """
    prior = priors.select(F.struct(*RATES)).scalar()  # one scalar subquery for all three
    cols = {rate: smooth(rate, support, prior[rate], m, compat) for rate, support, m in thresholds}
    return categories.select("category_id", "views", "carts",
                             *[cols[r].alias(r) for r in RATES])


def smooth_product_rates(products: DataFrame, smoothed_categories: DataFrame,
                         prices: DataFrame, thresholds=PRODUCT_SMOOTHING,
                         compat: bool = False) -> DataFrame:
    """The products table: rates shrunk towards the smoothed rates of their category.

    One join brings all three category priors; products whose category is unknown keep raw
    rates.  The product's relative price is attached.
    """
    priors = smoothed_categories.select("category_id", *[F.col(r).alias(f"_prior_{r}") for r in RATES])
    joined = products.join(priors, "category_id", "left")
    smoothed = {rate: smooth(rate, support, f"_prior_{rate}", m, compat)
                for rate, support, m in thresholds}
    out = joined.select(*[smoothed[c].alias(c) if c in smoothed else F.col(c)
                          for c in PRODUCT_COLUMNS])
    return attach_relative_price(out, prices)


def top_products(products: DataFrame, k: int = 50, by: str = "purchases") -> DataFrame:
    """The k best products by ``by`` (descending), ties by product id."""
    ranked = top_k(products, k, ordered([(by, "desc"), ("product_id", "asc")]))
    return ranked.select(F.col("rank").cast("int"), "product_id", "category_code", "views",
                         "carts", "purchases", "price", "purchase_per_view", "relative_price")


def feature_tables(events: DataFrame, cap_carts: bool = True, compat: bool = False,
                   materialise: bool = True) -> dict:
    """The feature job: products, categories, users and enriched events from one event log.

    ``cap_carts`` applies the session cart cap before every feature; ``compat=True`` takes
    the rate priors from uncapped events and the approximate quartiles.  The log is aggregated
    once, to (category, product) pairs; products, categories and priors derive from that.
    With ``materialise`` the pair and product tables are checkpointed (to the session's
    checkpoint folder) as soon as they are computed, so later consumers read them instead
    of the log.  The large tables (enriched events, users) stay lazy.
    """
    capped = cap_session_carts(events) if cap_carts else events.filter(
        F.col("event_type").isNotNull())

    if materialise:
        storage_root(events.sparkSession)  # the checkpoint folder must be known first

    def keep(df):
        return df.checkpoint() if materialise else df
    # the one scan of the log for products, categories and priors
    pairs = keep(_pair_aggregate(capped))
    per_product = keep(_products_from_pairs(pairs))
    products = product_features(capped, per_product)
    categories = _categories_from_pairs(pairs, per_product, compat)
    priors = global_rates(events) if compat else _priors_from_pairs(pairs)
    quartiles = category_price_quartiles_approx(products) if compat else \
        category_price_quartiles(products)
    prices = relative_price(products, quartiles)
    smoothed_categories = smooth_category_rates(categories, priors, compat=compat)
    products_table = smooth_product_rates(products, smoothed_categories, prices, compat=compat)
    categories_table = smoothed_categories.join(
        categories.select("category_id", "category_code", "number_of_products", "purchases",
                          "average_price"), "category_id")
    enriched = enriched_events(capped, prices)
    return {"capped": capped, "products": products_table, "categories": categories_table,
            "users": user_features(enriched), "enriched_events": enriched, "prices": prices,
            "priors": priors}


def top_viewed_categories(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed main categories among coded views: ``rank, main_category, views``."""
    views = events.filter((F.col("event_type") == "view") & present_text("category_code"))
    counts = views.groupBy(main_category("category_code").alias("main_category")).agg(
        F.count(F.lit(1)).alias("views"))
    ranked = top_k(counts, k, ordered([("views", "desc"), ("main_category", "asc")]))
    return ranked.select(F.col("rank").cast("int"), "main_category", "views")


def _coded_views_ranked(events: DataFrame, top: DataFrame) -> DataFrame:
    """Coded views with the rank of their main category (NULL outside the top list).

    The top list has at most k rows, so broadcasting it is bounded by construction.
    """
    views = events.filter((F.col("event_type") == "view") & present_text("category_code")
                          & F.col("user_id").isNotNull())
    views = views.withColumn("main_category", main_category("category_code"))
    return views.join(F.broadcast(top.select("main_category", "rank")), "main_category", "left")


def user_top_category_views(events: DataFrame, k: int = 10) -> DataFrame:
    """Per user, views and mean viewed price (3 decimals) inside the k top categories."""
    top = top_viewed_categories(events, k)
    inside = _coded_views_ranked(events, top).filter(F.col("rank").isNotNull())
    return inside.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.round(F.avg(clean_number("price")), 3).alias("average_price"))


def build_user_view_profiles(events: DataFrame, k: int = 10, top: DataFrame | None = None):
    """The segmentation input and its column legend.

    Per user with a coded view: ``average_price`` (3 decimals, 0 when no price),
    ``total_views`` over all coded views, and ``views_rank_1..k`` in the top categories.
    Conditional counts replace a pivot and its join.  Returns ``(profiles, legend)`` where
    the legend maps each ``views_rank_i`` column to its main category.  An earlier legend given
    as ``top`` keeps its categories and their order.
    """
    if top is None:
        top = top_viewed_categories(events, k)
    ranked = _coded_views_ranked(events, top)
    profiles = ranked.groupBy("user_id").agg(
        F.coalesce(F.round(F.avg(clean_number("price")), 3), F.lit(0.0)).alias("average_price"),
        F.count(F.lit(1)).alias("total_views"),
        *[count_if(F.col("rank") == i).alias(f"views_rank_{i}") for i in range(1, k + 1)])
    legend = top.select(F.concat(F.lit("views_rank_"), F.col("rank").cast("string")).alias("column"),
                        "rank", "main_category", "views")
    return profiles, legend


PROFILE_FEATURES = ["average_price", "total_views"] + [f"views_rank_{i}" for i in range(1, 11)]
