"""What prices and categories do to sales: price history, drill-down figures and the influence of categories."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import fill_category, money_sum, top_category
from shoplens.functions.numeric import usable_price
from shoplens.schema import PURCHASE, VIEW

#: Dimensions of the drill-down figures, coarse to fine.
DIMENSIONS = ("event_date", "top_category", "brand")
#: Sizes of the sketches: users are exact up to a thousand or so, and the median's rank is off by well under one per cent.
USER_SKETCH, PRICE_SKETCH = 14, 800


def price_history(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Periods of one list price per product, with the purchases made in each.

    The list price at an instant is the highest price viewed then, and holds until a view shows another. Purchases belong to the
    period they fall in; earlier ones than the first list price to none. Rows without product or time are left out.

    Both kinds of rows are first grouped by product and second, so a product's history grows with time and not with its traffic.
    """
    rows = ev.where(F.col("product_id").isNotNull() & F.col(time_col).isNotNull())
    rows = rows.select("product_id", F.col(time_col).alias("at"), "event_type", usable_price().alias("price"))
    key = ["product_id", "at"]
    listed = rows.where(F.col("event_type") == VIEW).groupBy(*key).agg(F.max("price").alias("list_price")).where("list_price is not null")
    order = Window.partitionBy("product_id").orderBy("at")
    before = F.lag("list_price").over(order)
    changes = listed.withColumn("before", before).where("before is null or before <> list_price").drop("before")
    changes = changes.withColumn("valid_to", F.lead("at").over(order))
    bought = rows.where(F.col("event_type") == PURCHASE).groupBy(*key, "price").agg(F.count("*").alias("n"))
    bought = bought.groupBy(*key).agg(F.collect_list(F.struct("price", "n")).alias("sold"))
    period = F.struct(F.col("at").alias("valid_from"), "valid_to", "list_price")
    both = changes.select(*key, period.alias("period")).unionByName(bought, allowMissingColumns=True)
    # A change sorts before the purchases of its second.
    held = F.last("period", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("at", F.col("period").isNull()))
    sold = both.withColumn("period", held).where("period is not null").select("product_id", "period.*", F.explode_outer("sold").alias("sold"))
    n, price = F.coalesce("sold.n", F.lit(0)), F.col("sold.price")
    return sold.groupBy("product_id", "valid_from", "valid_to", "list_price").agg(
        F.sum(n).alias("purchases"),
        F.sum(F.when(price < F.col("list_price"), n).otherwise(0)).alias("purchases_below"),
        F.coalesce(money_sum(F.round(price * n, 6)), F.lit(0.0)).alias("revenue"),
    ).select("product_id", "valid_from", "valid_to", "list_price", "purchases", "purchases_below", "revenue")


def event_summaries(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Events, revenue and sketches of users and prices for each date, top-level category and brand.

    Rows of this table can be merged into any coarser figures with ``merged_summaries``, without reading the events again.
    """
    rows = ev.select(F.to_date(time_col).alias("event_date"), fill_category().alias("top_category"), "brand", "event_type", "price", "user_id")
    return rows.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("events"),
        F.coalesce(money_sum(F.when(F.col("event_type") == PURCHASE, F.col("price"))), F.lit(0.0)).alias("revenue"),
        F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), USER_SKETCH).alias("users"),
        F.kll_sketch_agg_double(usable_price(), PRICE_SKETCH).alias("prices"),
    )


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """Figures for every combination of date, category and brand and all coarser ones; ``level`` names the dimensions in use."""
    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]
    cube = summaries.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *used).alias("level"),
        F.sum("events").alias("events"),
        money_sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"),
    )
    median = F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return cube.select("level", *DIMENSIONS, "events", "revenue", F.coalesce("users", F.lit(0)).cast("long").alias("users"), median.alias("median_price"))


def session_steps(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """The path of each session: its top-level categories in order of their first event (ties by name), and whether it bought.

    Rows without time, session or category are left out. A session shrinks to one row per category before it is gathered.
    """
    rows = ev.where(F.col(time_col).isNotNull() & F.col("user_session").isNotNull() & (F.col("category_code") != ""))
    first = rows.groupBy("user_session", top_category("category_code").alias("top_category")).agg(
        F.min(time_col).alias("at"), F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("sale")
    )
    path = F.sort_array(F.collect_list(F.struct("at", "top_category")))["top_category"]
    return first.groupBy("user_session").agg(path.alias("path"), F.max("sale").alias("sale"))


def category_influence(ev: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """The share of sales lost if all sessions that reach a category ended there, by a Markov chain over the sessions' steps.

    Sessions walk from a start over their categories to a sale or an exit. A category's influence is 1 - Q / P, where P is the chance of
    a sale and Q the same with the category leading to the exit. Returns top_category, sessions, influence and lost_sales; the last two are NULL
    without sales. The chain has one row per pair of neighbouring categories, however many sessions there are.
    """
    steps = session_steps(ev, time_col)
    # Categories get a prefix, so that none can be mistaken for the start, the sale or the exit.
    places = F.concat(F.array(F.lit("start")), F.transform("path", lambda c: F.concat(F.lit("="), c)), F.array(F.when(F.col("sale"), "sale").otherwise("exit")))
    walked = steps.select(places.alias("places")).select(F.explode(F.arrays_zip(
        F.slice("places", 1, F.size("places") - 1).alias("a"), F.slice("places", 2, F.size("places") - 1).alias("b"))).alias("step"))
    counts = walked.groupBy("step.a", "step.b").agg(F.count("*").alias("n"))

    def solve(chain: pd.DataFrame) -> pd.DataFrame:
        chain = chain[["a", "b", "n"]]
        names = sorted({*chain["a"], *chain["b"]} - {"start", "sale", "exit"})
        at = {name: i for i, name in enumerate(["start", *names])}
        moves, sale = np.zeros((len(at), len(at))), np.zeros(len(at))
        for a, b, n in chain.itertuples(index=False):
            if b in at:
                moves[at[a], at[b]] = n
            elif b == "sale":
                sale[at[a]] = n
        total = chain.groupby("a")["n"].sum()
        leave = np.array([total[name] for name in at])
        visits = np.linalg.inv(np.eye(len(at)) - moves / leave[:, None])
        chance = visits @ (sale / leave)
        # Sales that pass a category: the chance to reach it from the start, times that of a sale from there.
        reach = visits[0] / np.diag(visits)
        lost = reach * chance / chance[0] if chance[0] > 0 else np.full(len(at), np.nan)
        sessions = [int(chain.loc[chain["b"] == name, "n"].sum()) for name in names]
        sales = float(chain.loc[chain["b"] == "sale", "n"].sum())
        return pd.DataFrame({"top_category": [x[1:] for x in names], "sessions": sessions, "influence": lost[1:], "lost_sales": lost[1:] * sales})

    found = counts.withColumn("chain", F.lit(1)).groupBy("chain").applyInPandas(solve, "top_category string, sessions long, influence double, lost_sales double")
    return found.select("top_category", "sessions", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("influence", "lost_sales")])
