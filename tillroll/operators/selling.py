"""Reports on who buys, what is bought together and what an order is worth to its buyer.

All take the enriched sales lines (see :mod:`tillroll.operators.enrich`), in which repeated
product and store rows repeat a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import money_units, round_money, round_ratio
from tillroll.operators.enrich import revenue
from tillroll.operators.joins import sized_broadcast
from tillroll.operators.profile import order_statistics
from tillroll.operators.ranges import with_running_total
from tillroll.operators.views import RATE_SCALE
from tillroll.sources.store import run_folder


def customer_totals(se: DataFrame) -> DataFrame:
    """First and last order date, distinct orders and exact revenue of every buying customer."""
    return se.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.coalesce(revenue(), F.lit(0))).alias("revenue"),
    )


def customer_value_scores(se: DataFrame, levels: int = 5) -> DataFrame:
    """Customers scored from 1 to ``levels`` by how recently, how often and for how much they bought.

    A score is one plus the whole part of ``levels`` times the share of customers with a strictly
    lower value, so equal values share a score. That share passes ``k / levels`` exactly when the
    value exceeds the customer at that place in sorted order. So a few exact order statistics
    decide all scores, and customers are never sorted or ranked in one task. The totals are
    stored first, because finding the order statistics reads them several times.
    """
    path = run_folder(se.sparkSession, "customer-totals")
    totals = customer_totals(se).select(
        "*",
        F.unix_date("last_order").alias("recency"),
        F.col("orders").alias("frequency"),
        money_units(F.col("revenue")).cast("long").alias("monetary"),
    )
    totals.write.parquet(path)
    totals = se.sparkSession.read.schema(totals.schema).parquet(path)

    measures = ("recency", "frequency", "monetary")
    ends = totals.agg(F.count("*").alias("n"), *[f(m).alias(f"{f.__name__}_{m}") for m in measures for f in (F.min, F.max)]).first()
    # Zero-based places in sorted order that a value must exceed to reach scores 2, 3 and so on.
    places = [-(-k * ends["n"] // levels) - 1 for k in range(1, levels)]
    wanted = {(m, p): (ends[f"min_{m}"], ends[f"max_{m}"]) for m in measures for p in places} if ends["n"] else {}
    found = order_statistics(totals, wanted) if wanted else {}

    def score(measure: str) -> Column:
        passed = [(F.col(measure) > F.lit(found[measure, p])).cast("int") for p in places] if found else []
        return sum(passed, F.lit(1)).cast("int").alias(f"{measure}_score")

    return totals.select(
        "customer_key", "first_order", "last_order", "orders", round_money(F.col("revenue")).alias("revenue_usd"), *map(score, measures)
    )


def products_bought_together(se: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each, and the lift.

    The lines are shuffled once, into one basket of distinct products per order; a basket is
    bounded by the product catalogue, however many lines the order has. Pairs are counted
    before they are shuffled.
    """
    baskets = se.groupBy("order_number").agg(F.sort_array(F.collect_set("product_key")).alias("products"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    # The filter keeps every basket; it reads the products so that this count shares their shuffle.
    total = baskets.where(F.size("products") > 0).agg(F.count("*")).scalar()
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    of_a = orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    of_b = orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    both, a, b = (F.col(c).cast("double") for c in ("orders_both", "orders_a", "orders_b"))
    return (
        pairs.join(of_a, "product_a")
        .join(of_b, "product_b")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", (both * total / (a * b)).alias("lift"))
    )


def rates_by_day(rates: DataFrame, days: DataFrame) -> DataFrame:
    """The latest usable rate on or before each of ``days`` (``currency``, ``day``), where there is one.

    A day's rate is the mean of its rows above 0, given as their exact sum and count. The window
    holds one row per day of a currency.
    """
    usable = rates.where("exchange > 0 AND date IS NOT NULL AND currency IS NOT NULL").groupBy("currency", F.col("date").alias("day")).agg(
        F.sum(F.col("exchange").cast(f"decimal(20,{RATE_SCALE})")).alias("fx_sum"), F.count("*").alias("fx_rows")
    )
    rate = F.struct(F.col("day").alias("rate_date"), "fx_sum", "fx_rows").alias("rate")
    wanted = days.where("currency IS NOT NULL AND day IS NOT NULL").join(usable, ["currency", "day"], "left_anti").distinct()
    timeline = usable.select("currency", "day", rate).unionByName(wanted, allowMissingColumns=True)
    latest = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    return timeline.select("currency", "day", latest.alias("rate")).where("rate IS NOT NULL").select("currency", "day", "rate.*")


def order_value_local(se: DataFrame, sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Value of each order in US dollars and in the buyer's currency, at the latest rate known that day.

    ``sales`` are the lines that ``se`` was made from: their few distinct order days are read
    without any join. An order without an earlier rate keeps its row, with NULL local value.
    """
    days = sales.select(F.col("currency_code").alias("currency"), F.col("order_date").alias("day")).distinct()
    known = sized_broadcast(rates_by_day(rates, days))
    orders = se.groupBy("order_number", "order_date", "currency_code").agg(F.sum(revenue()).alias("revenue"))
    joined = orders.join(known, (F.col("currency_code") == F.col("currency")) & (F.col("order_date") == F.col("day")), "left")
    scale = 10**RATE_SCALE
    units, n = money_units(F.col("fx_sum"), RATE_SCALE), F.col("fx_rows").cast("decimal(38,0)")
    return joined.select(
        "order_number",
        "order_date",
        "currency_code",
        round_money(F.col("revenue")).alias("revenue_usd"),
        "rate_date",
        round_ratio(units, n * scale, 6).alias("rate"),
        round_ratio((money_units(F.col("revenue")) * units).cast("decimal(38,0)"), n * (100 * scale)).alias("revenue_local"),
    )


def product_revenue_classes(se: DataFrame, first_pct: int = 80, second_pct: int = 95) -> DataFrame:
    """Products in three classes: A brings the first ``first_pct`` % of revenue, B what follows up to
    ``second_pct`` %, C the rest; with the revenue share of all that earn at least as much.

    Products are told apart by name. Those with equal revenue share a class, so revenues are summed
    per distinct value first, and the running total over those values spans many tasks.
    """
    products = se.groupBy("product_name").agg(F.coalesce(F.sum(revenue()), F.lit(0)).alias("revenue"))
    levels = products.groupBy("revenue").agg(F.sum("revenue").alias("together"))
    reached = with_running_total(levels, F.col("revenue").desc(), "together", "reached")
    total = reached.agg(F.sum("together")).scalar()
    before = F.col("reached") - F.col("together")
    below = lambda pct: before * 100 < total * pct
    return products.join(reached, "revenue").select(
        "product_name",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_ratio(money_units(F.col("reached")) * 100, money_units(total)).alias("cumulative_pct"),
        F.when(below(first_pct), "A").when(below(second_pct), "B").otherwise("C").alias("revenue_class"),
    )


def delivery_promise_breaches(se: DataFrame, customers: DataFrame, promised_days: int = 7) -> DataFrame:
    """Delivered orders per sales channel and buyer's country, and those of them that took longer than
    ``promised_days``.

    An order counts once however many lines it has, so lines are first reduced to orders, before
    they meet the customer table. Buyers without a customer row have no country.
    """
    channel = F.when(F.col("state") == "Online", "Online").otherwise("Physical")
    late = F.max((F.col("delivery_days") > promised_days).cast("int")).alias("late")
    orders = se.where("delivery_days IS NOT NULL").groupBy(channel.alias("channel"), "customer_key", "order_number").agg(late)
    placed = orders.join(customers.select("customer_key", "country").distinct(), "customer_key", "left")
    # an order number may belong to several customers
    once = placed.groupBy("channel", "country", "order_number").agg(F.max("late").alias("late"))
    delivered, breaches = F.count("order_number"), F.sum(F.when(F.col("order_number").isNotNull(), F.col("late")).otherwise(0))
    return once.groupBy("channel", "country").agg(
        delivered.alias("delivered_orders"), breaches.alias("late_orders"), round_ratio(breaches * 100, delivered).alias("late_pct")
    )
