"""Business reports over events: brand and category funnels, conversion, sessions.

Every report is one grouped aggregate with partial (map-side) aggregation, so
a brand or event type that holds a large share of rows is combined inside each
task before the shuffle. Conditional counts share a single pass; rates are
derived from the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import (
    fill_category,
    half_up_quotient,
    money_mean,
    money_mean_rounded,
    money_sum,
    price_band,
    price_band_order,
    safe_rate,
    top_category,
)
from shoplens.operators.transforms import filter_event_type, filter_has_category, sort_report, top_k
from shoplens.schema import CART, PURCHASE, VIEW

def _is(kind: str):
    return F.col("event_type") == F.lit(kind)


def funnel_counts() -> list:
    """views, carts and purchases: rows whose event type is exactly that word."""
    return [
        F.count_if(_is(VIEW)).alias("views"),
        F.count_if(_is(CART)).alias("carts"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
    ]


def with_total(grouped: DataFrame, rows: DataFrame, name: str = "_total") -> DataFrame:
    """Add the row count of ``rows`` as a column, from one scalar subquery, for shares of all rows."""
    return grouped.withColumn(name, rows.select(F.count(F.lit(1))).scalar())


def _per_brand(ev: DataFrame, kind: str, count_name: str, mean_name: str, sum_name: str) -> DataFrame:
    g = (
        filter_event_type(ev, kind)
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias(count_name),
            money_mean("price").alias(mean_name),
            money_sum("price").alias(sum_name),
        )
    )
    return sort_report(g, count_name, tie_keys="brand")


def views_per_brand(ev: DataFrame) -> DataFrame:
    """Count, mean and sum of price over views, per brand; count descending."""
    return _per_brand(ev, VIEW, "view_count", "avg_price", "total_value")


def cart_per_brand(ev: DataFrame) -> DataFrame:
    """Count, mean and sum of price over cart events, per brand."""
    return _per_brand(ev, CART, "cart_count", "avg_price", "potential_revenue")


def purchase_per_brand(ev: DataFrame) -> DataFrame:
    """Count, mean and sum of price over purchases, per brand; one purchase is one order."""
    return _per_brand(ev, PURCHASE, "purchase_count", "avg_order_value", "total_revenue")


def brand_funnel(ev: DataFrame) -> DataFrame:
    """Unsorted one-pass funnel per brand: counts, revenue and two conversion rates."""
    purchase_price = F.when(_is(PURCHASE), F.col("price"))
    return (
        ev.groupBy("brand")
        .agg(*funnel_counts(), F.coalesce(money_sum(purchase_price), F.lit(0.0)).alias("revenue"))
        .withColumn("view_to_cart_rate", safe_rate("carts", "views"))
        .withColumn("view_to_purchase_rate", safe_rate("purchases", "views"))
    )


def brand_report(ev: DataFrame) -> DataFrame:
    """Funnel per brand, revenue descending; rates are NULL without views."""
    return sort_report(brand_funnel(ev), "revenue", tie_keys="brand")


def category_report(ev: DataFrame, k: int = 10) -> DataFrame:
    """Funnel counts of the k busiest top-level categories; blank categories excluded."""
    g = (
        filter_has_category(ev)
        .groupBy(top_category("category_code").alias("top_category"))
        .agg(F.count(F.lit(1)).alias("event_count"), *funnel_counts())
    )
    return top_k(g, "event_count", k, tie_keys="top_category")


def brand_stats(ev: DataFrame) -> DataFrame:
    """Events, rounded mean and total price per named brand over all event types."""
    g = (
        ev.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count("event_type").alias("total_events"),
            money_mean_rounded("price").alias("avg_price"),
            F.round(money_sum("price"), 2).alias("total_value"),
        )
    )
    return sort_report(g, "total_events", tie_keys="brand")


def type_brand_counts(ev: DataFrame) -> DataFrame:
    """Frequency of every (event_type, brand) pair, count descending."""
    g = ev.groupBy("event_type", "brand").agg(F.count(F.lit(1)).alias("count"))
    return sort_report(g, "count", tie_keys=["event_type", "brand"])


def funnel_stages(ev: DataFrame) -> DataFrame:
    """Events, distinct users and summed price per event type, by type."""
    g = ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("user_id").alias("unique_users"),
        money_sum("price").alias("total_value"),
    )
    return sort_report(g, "event_type", descending=False)


def conversion_rates(ev: DataFrame) -> DataFrame:
    """Whole-table funnel in one row; ratios of event counts, so rates may exceed 100."""
    return ev.agg(*funnel_counts()).select(
        "views",
        "carts",
        "purchases",
        safe_rate("carts", "views").alias("view_to_cart_rate"),
        safe_rate("purchases", "views").alias("view_to_purchase_rate"),
        safe_rate("purchases", "carts").alias("cart_to_purchase_rate"),
    )


def brand_series(ev: DataFrame, k: int = 10) -> DataFrame:
    """View, cart and purchase counts of the k most viewed brands, for the brand chart."""
    g = ev.groupBy("brand").agg(*funnel_counts())
    return top_k(g, "views", k, tie_keys="brand")


def session_metrics(ev: DataFrame) -> DataFrame:
    """Users, sessions, sessions per user, events per session and the share of sessions with a purchase."""
    session = F.col("user_session")
    r = ev.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(session).alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(_is(PURCHASE), session)).alias("purchase_sessions"),
    )
    return r.select(
        "users",
        "sessions",
        half_up_quotient("sessions", "users").alias("sessions_per_user"),
        half_up_quotient("rows", "sessions").alias("events_per_session"),
        safe_rate("purchase_sessions", "sessions").alias("purchase_session_pct"),
    )


def category_conversion(ev: DataFrame, default: str = "uncategorized") -> DataFrame:
    """Traffic share and view-to-purchase conversion per top-level category."""
    g = ev.groupBy(fill_category("category_code", default).alias("top_category")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(_is(VIEW)).alias("views"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
    )
    r = with_total(g, ev).select(
        "top_category",
        "event_count",
        safe_rate("event_count", "_total").alias("event_pct"),
        safe_rate("purchases", "views").alias("conversion_rate"),
    )
    return sort_report(r, "event_count", tie_keys="top_category")


def price_band_conversion(ev: DataFrame) -> DataFrame:
    """Traffic share, conversion and mean purchase price per price band."""
    g = ev.groupBy(
        price_band("price").alias("price_range"), price_band_order("price").alias("_band")
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(_is(VIEW)).alias("views"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
        money_mean_rounded(F.when(_is(PURCHASE), F.col("price"))).alias("revenue_per_purchase"),
    )
    return with_total(g, ev).orderBy("_band").select(
        "price_range",
        "event_count",
        safe_rate("event_count", "_total").alias("event_pct"),
        safe_rate("purchases", "views").alias("conversion_rate"),
        "revenue_per_purchase",
    )


LEADERBOARD_METRICS = ("revenue", "view_to_purchase_rate", "total_value", "avg_price")


def session_funnel(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Per session, whether a view was followed by a cart and that by a purchase, equal times included.

    Events without a readable time reach no stage. Each percentage is the share of all sessions that reach the stage.
    """
    rows = ev.where("user_session is not null").select("user_session", "event_type", F.col(time_col).alias("at"))
    time = lambda kind: F.when(F.col("event_type") == kind, F.col("at"))
    ends = rows.groupBy("user_session").agg(
        F.min(time(VIEW)).alias("view"), F.min(time(CART)).alias("first_cart"), F.max(time(CART)).alias("last_cart"), F.max(time(PURCHASE)).alias("purchase")
    )
    # A purchase counts if some cart lies between the first view and the last purchase. The first or the last cart mostly tells;
    # only sessions with the one before and the other after that span need their other carts.
    inside = lambda c: F.coalesce(F.col(c).between(F.col("view"), F.col("purchase")), F.lit(False))
    unsettled = ends.where("first_cart < view and view <= purchase and last_cart > purchase").select("user_session", "view", "purchase")
    carts = rows.where(F.col("event_type") == CART).select("user_session", "at")
    between = carts.join(unsettled, "user_session").where(inside("at")).select("user_session", F.lit(True).alias("between")).distinct()
    flags = ends.join(between, "user_session", "left").select(
        "user_session",
        F.col("view").isNotNull().alias("viewed"),
        F.coalesce(F.col("last_cart") >= F.col("view"), F.lit(False)).alias("carted"),
        (inside("first_cart") | inside("last_cart") | F.col("between").isNotNull()).alias("purchased"),
    )
    stages = ("viewed", "carted", "purchased")
    shares = flags.select(F.struct(*[safe_rate(F.count_if(F.col(c)), F.count("*")).alias(f"{c}_pct") for c in stages])).scalar()
    return flags.withColumn("_shares", shares).select("user_session", *stages, "_shares.*")


def brand_leaderboard(ev: DataFrame, k: int = 3, metrics=LEADERBOARD_METRICS) -> DataFrame:
    """Top k named brands for each metric, rank 1..k, ties by brand ascending.

    The rank filter over a window lets Spark keep only k rows per metric in
    each task before the shuffle, so no task sees every brand of a metric.
    """
    purchase_price = F.when(_is(PURCHASE), F.col("price"))
    per_brand = (
        ev.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count_if(_is(VIEW)).alias("views"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
            F.coalesce(money_sum(purchase_price), F.lit(0.0)).alias("revenue"),
            F.round(money_sum("price"), 2).alias("total_value"),
            money_mean_rounded("price").alias("avg_price"),
        )
        .withColumn("view_to_purchase_rate", safe_rate("purchases", "views"))
    )
    long = per_brand.select(
        "brand",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ),
    ).filter(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("brand").asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return ranked.orderBy(order, "rank").select("metric", F.col("rank").cast("int").alias("rank"), "brand", "value")


# DuckDB statements stating what each report returns, over a view named shop_events.
_MONEY_SUM = "CAST(sum(CASE WHEN NOT isnan({p}) THEN CAST({p} AS DECIMAL(18,2)) END) AS DOUBLE)"
_MONEY_CNT = "count(CASE WHEN NOT isnan({p}) THEN {p} END)"
_RATE = "CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


def _money_mean(p: str = "price") -> str:
    return (
        f"CAST(sum(CASE WHEN NOT isnan({p}) THEN CAST({p} AS DECIMAL(18,2)) END) AS DOUBLE)"
        f" / nullif({_MONEY_CNT.format(p=p)}, 0)"
    )


def _per_brand_sql(kind: str, cnt: str, mean: str, total: str) -> str:
    return f"""
SELECT brand, count(*) AS {cnt}, {_money_mean()} AS {mean}, {_MONEY_SUM.format(p='price')} AS {total}
FROM shop_events WHERE event_type = '{kind}'
GROUP BY brand ORDER BY {cnt} DESC, brand ASC NULLS LAST
"""


VIEWS_PER_BRAND_SQL = _per_brand_sql("view", "view_count", "avg_price", "total_value")
CART_PER_BRAND_SQL = _per_brand_sql("cart", "cart_count", "avg_price", "potential_revenue")
PURCHASE_PER_BRAND_SQL = _per_brand_sql("purchase", "purchase_count", "avg_order_value", "total_revenue")

BRAND_REPORT_SQL = f"""
WITH g AS (
  SELECT brand,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         coalesce({_MONEY_SUM.format(p="CASE WHEN event_type = 'purchase' THEN price END")}, 0.0) AS revenue
  FROM shop_events GROUP BY brand)
SELECT brand, views, carts, purchases, revenue,
       {_RATE.format(n='carts', d='views')} AS view_to_cart_rate,
       {_RATE.format(n='purchases', d='views')} AS view_to_purchase_rate
FROM g ORDER BY revenue DESC, brand ASC NULLS LAST
"""

CATEGORY_REPORT_SQL = """
SELECT split_part(category_code, '.', 1) AS top_category,
       count(*) AS event_count,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE category_code IS NOT NULL AND category_code <> ''
GROUP BY 1 ORDER BY event_count DESC, top_category ASC LIMIT 10
"""

BRAND_STATS_SQL = f"""
WITH g AS (
  SELECT brand, count(event_type) AS total_events,
         CAST(round(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18,2)) END) * 100) AS BIGINT) AS cents,
         {_MONEY_CNT.format(p='price')} AS n,
         {_MONEY_SUM.format(p='price')} AS total_value
  FROM shop_events WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, total_events,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END AS avg_price,
       total_value
FROM g ORDER BY total_events DESC, brand ASC
"""

TYPE_BRAND_COUNTS_SQL = """
SELECT event_type, brand, count(*) AS count FROM shop_events
GROUP BY event_type, brand ORDER BY count DESC, event_type ASC NULLS LAST, brand ASC NULLS LAST
"""

FUNNEL_STAGES_SQL = f"""
SELECT event_type, count(*) AS count, count(DISTINCT user_id) AS unique_users,
       {_MONEY_SUM.format(p='price')} AS total_value
FROM shop_events GROUP BY event_type ORDER BY event_type ASC NULLS LAST
"""

CONVERSION_RATES_SQL = f"""
WITH g AS (
  SELECT count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events)
SELECT views, carts, purchases,
       {_RATE.format(n='carts', d='views')} AS view_to_cart_rate,
       {_RATE.format(n='purchases', d='views')} AS view_to_purchase_rate,
       {_RATE.format(n='purchases', d='carts')} AS cart_to_purchase_rate
FROM g
"""

BRAND_SERIES_SQL = """
SELECT brand,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events GROUP BY brand ORDER BY views DESC, brand ASC NULLS LAST LIMIT 10
"""

SESSION_METRICS_SQL = """
WITH g AS (
  SELECT count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions, count(*) AS n,
         count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS ps
  FROM shop_events)
SELECT users, sessions,
       CASE WHEN users = 0 THEN NULL ELSE ((200 * sessions + users) // (2 * users)) / 100.0 END AS sessions_per_user,
       CASE WHEN sessions = 0 THEN NULL ELSE ((200 * n + sessions) // (2 * sessions)) / 100.0 END AS events_per_session,
       CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * ps + sessions) // (2 * sessions)) / 100.0 END AS purchase_session_pct
FROM g
"""

CATEGORY_CONVERSION_SQL = f"""
WITH g AS (
  SELECT coalesce(split_part(nullif(category_code, ''), '.', 1), 'uncategorized') AS top_category,
         count(*) AS event_count,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events GROUP BY 1),
t AS (SELECT sum(event_count) AS total FROM g)
SELECT top_category, event_count,
       {_RATE.format(n='event_count', d='total')} AS event_pct,
       {_RATE.format(n='purchases', d='views')} AS conversion_rate
FROM g, t ORDER BY event_count DESC, top_category ASC
"""

_BAND_SQL = """CASE WHEN price IS NULL OR isnan(price) THEN 'unknown' WHEN price < 50 THEN '0-50'
 WHEN price < 100 THEN '50-100' WHEN price < 200 THEN '100-200' WHEN price < 500 THEN '200-500'
 WHEN price < 1000 THEN '500-1000' ELSE '1000+' END"""
_BAND_ORDER_SQL = """CASE WHEN price IS NULL OR isnan(price) THEN 6 WHEN price < 50 THEN 0
 WHEN price < 100 THEN 1 WHEN price < 200 THEN 2 WHEN price < 500 THEN 3
 WHEN price < 1000 THEN 4 ELSE 5 END"""

PRICE_BAND_CONVERSION_SQL = f"""
WITH g AS (
  SELECT {_BAND_SQL} AS price_range, {_BAND_ORDER_SQL} AS o,
         count(*) AS event_count,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(round(sum(CASE WHEN event_type = 'purchase' AND NOT isnan(price) THEN CAST(price AS DECIMAL(18,2)) END) * 100) AS BIGINT) AS cents,
         count(CASE WHEN event_type = 'purchase' AND NOT isnan(price) THEN price END) AS n
  FROM shop_events GROUP BY 1, 2),
t AS (SELECT sum(event_count) AS total FROM g)
SELECT price_range, event_count,
       {_RATE.format(n='event_count', d='total')} AS event_pct,
       {_RATE.format(n='purchases', d='views')} AS conversion_rate,
       CASE WHEN n = 0 THEN NULL ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END AS revenue_per_purchase
FROM g, t ORDER BY o
"""

BRAND_LEADERBOARD_SQL = f"""
WITH b AS (
  SELECT brand,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         coalesce({_MONEY_SUM.format(p="CASE WHEN event_type = 'purchase' THEN price END")}, 0.0) AS revenue,
         {_MONEY_SUM.format(p='price')} AS total_value,
         CAST(round(sum(CASE WHEN NOT isnan(price) THEN CAST(price AS DECIMAL(18,2)) END) * 100) AS BIGINT) AS cents,
         {_MONEY_CNT.format(p='price')} AS n
  FROM shop_events WHERE brand IS NOT NULL GROUP BY brand),
m AS (
  SELECT brand, revenue,
         {_RATE.format(n='purchases', d='views')} AS view_to_purchase_rate,
         total_value,
         CASE WHEN n = 0 THEN NULL ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END AS avg_price
  FROM b),
l AS (
  SELECT 1 AS o, 'revenue' AS metric, brand, revenue AS value FROM m
  UNION ALL SELECT 2, 'view_to_purchase_rate', brand, view_to_purchase_rate FROM m
  UNION ALL SELECT 3, 'total_value', brand, total_value FROM m
  UNION ALL SELECT 4, 'avg_price', brand, avg_price FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, brand ASC) AS rank
      FROM l WHERE value IS NOT NULL)
SELECT metric, CAST(rank AS INTEGER) AS rank, brand, value FROM r WHERE rank <= 3 ORDER BY o, rank
"""
