"""The KPI views over the enriched sales lines.

Every function takes the enriched lines (see :mod:`tillroll.operators.enrich`) and, where a
view joins a dimension a second time, the cleaned dimension table. Measures are exact
decimal sums; shares, growth and averages are rounded once, half away from zero, by
:func:`tillroll.functions.exact.round_ratio`.

Plans are shaped for large inputs: lines are aggregated (with map-side partial aggregation)
before any shuffle, dimensions are joined by size-checked broadcast, and windows run only
over aggregated rows (months, categories, cohorts) or are partitioned by a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.exact import money_units, round_money, round_ratio
from tillroll.operators.enrich import revenue
from tillroll.operators.joins import join_dimension, sized_broadcast

NEW = "New Customers"
REPEAT = "Repeat Customers"


def month_column() -> Column:
    """``month_start``: the first day of the order month."""
    return month_start(F.col("order_date")).alias("month_start")


def _cents(col: str = "revenue") -> Column:
    return money_units(F.col(col))


def with_category(se: DataFrame, products: DataFrame) -> DataFrame:
    """Join the lines again to products for ``category``; every matching product row counts."""
    return join_dimension(se, products.select("product_key", "category"), "product_key")


def units_sold(se: DataFrame, *columns: str | Column) -> DataFrame:
    """Units (``quantity``) sold at each list price per ``columns``.

    Products have few prices, so revenue is multiplied out for a few sums instead of every line.
    """
    return se.groupBy(*columns, "unit_price_usd").agg(F.sum("quantity").alias("quantity"))


def product_months(se: DataFrame) -> DataFrame:
    """Units sold per product, list price and order month, dated on the first of the month.

    Revenue by product and month is the same over these rows as over the lines.
    """
    return units_sold(se, "product_key", month_start(F.col("order_date")).alias("order_date"))


def store_months(se: DataFrame) -> DataFrame:
    """Revenue per store, currency and order month, as one line each: a unit at the price of all.

    Revenue by store, currency and month is the same over these rows as over the lines.
    """
    sums = se.groupBy("store_key", "currency_code", month_start(F.col("order_date")).alias("order_date")).agg(F.sum(revenue()).alias("unit_price_usd"))
    return sums.withColumn("quantity", F.lit(1))


def top_products_per_country(se: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling product names by revenue in each store country.

    Keys sharing a name merge. Ties on revenue break on the name, so ranks never tie.
    """
    groups = units_sold(se, "country", "product_name").groupBy("country", "product_name").agg(F.sum(revenue()).alias("revenue"))
    w = Window.partitionBy("country").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    )
    ranked = groups.withColumn("product_rank", F.rank().over(w)).where(F.col("product_rank") <= n)
    return ranked.select(
        "country",
        "product_name",
        round_money(F.col("revenue")).alias("total_revenue_usd"),
        F.col("product_rank").cast("int").alias("product_rank"),
    ).orderBy(F.col("country").asc_nulls_first(), "product_rank")


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Month-on-month % change and 3-row moving average over a (month_start, revenue) table.

    One row per month: the unpartitioned window holds one row per calendar month only.
    """
    w = Window.orderBy("month_start")
    frame = w.rowsBetween(-2, 0)
    rows = monthly.withColumn("cents", _cents()).select(
        "month_start",
        "revenue",
        "cents",
        F.lag("cents").over(w).alias("previous"),
        F.sum("cents").over(frame).alias("recent"),
        F.count("cents").over(frame).alias("months"),
    )
    return rows.select(
        "month_start",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_ratio((F.col("cents") - F.col("previous")) * 100, F.col("previous")).alias("mom_pct_change"),
        round_ratio(F.col("recent"), F.col("months") * 100).alias("ma_3mo"),
    ).orderBy("month_start")


def monthly_revenue(se: DataFrame) -> DataFrame:
    """Revenue per order month (``month_start``, ``revenue``), unrounded."""
    return se.groupBy(month_column()).agg(F.sum(revenue()).alias("revenue"))


def monthly_revenue_trend(se: DataFrame) -> DataFrame:
    """Monthly revenue with month-on-month % change and a three-month moving average.

    The previous row is the nearest earlier month with sales; empty months are skipped.
    """
    return revenue_trend(monthly_revenue(se))


def top_customers(se: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue and their share of matched revenue.

    Revenue is first summed per customer key (map-side combine absorbs hot customers), then
    joined to the customer rows, so the join sees one row per key instead of every line; the
    summed side is already partitioned by the key, so only the customer rows are shuffled.
    A key with two names forms two groups; a repeated customer row counts twice.
    """
    per_key = se.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.sum(revenue()).alias("revenue")
    )
    # The customer table grows with the business, so its join strategy is left to adaptive
    # execution, which broadcasts it at run time only when it proves small.
    names = customers.select("customer_key", "name")
    groups = per_key.join(names, "customer_key", "inner").groupBy("customer_key", "name").agg(
        F.sum("revenue").alias("revenue")
    )
    # The grand total is a scalar subquery, bound to a column once so it is computed once.
    total = groups.agg(money_units(F.sum("revenue"))).scalar()
    ranked = groups.withColumn("_total", total).select(
        "customer_key",
        "name",
        round_money(F.col("revenue")).alias("lifetime_revenue_usd"),
        round_ratio(_cents() * 100, F.col("_total")).alias("pct_of_total"),
    )
    top = ranked.orderBy(
        F.col("lifetime_revenue_usd").desc_nulls_last(),
        F.col("customer_key").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
    )
    return top.limit(n)


def category_monthly_revenue(se: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, month_start), with the second product join."""
    return with_category(se, products).groupBy("category", month_column()).agg(F.sum(revenue()).alias("revenue"))


def category_yoy_growth(se: DataFrame, products: DataFrame, offset: int = 12) -> DataFrame:
    """Monthly category revenue against the value ``offset`` rows earlier in that category.

    The offset counts rows, not calendar months, so after a gap it compares a different month.
    """
    monthly = category_monthly_revenue(se, products)
    w = Window.partitionBy("category").orderBy("month_start")
    cents = _cents()
    base = F.lag(cents, offset).over(w)
    base_rev = F.lag(F.col("revenue"), offset).over(w)
    return monthly.select(
        "category",
        "month_start",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_money(base_rev).alias("revenue_last_year"),
        round_ratio((cents - base) * 100, base).alias("yoy_growth_pct"),
    ).orderBy(F.col("category").asc_nulls_first(), "month_start")


def category_seasonality(se: DataFrame, products: DataFrame) -> DataFrame:
    """Rank calendar months in each category by average monthly revenue across years.

    A month is averaged over only the years that have it; absent months get no row.
    """
    per_year = with_category(se, products).groupBy(
        "category",
        F.year("order_date").alias("yr"),
        F.month("order_date").alias("month_num"),
    ).agg(F.sum(revenue()).alias("revenue"))
    avg = per_year.groupBy("category", "month_num").agg(
        F.sum(_cents()).alias("cents"), F.count("revenue").alias("years")
    )
    exact_avg = F.col("cents") / F.col("years")
    w = Window.partitionBy("category").orderBy(exact_avg.desc_nulls_last(), F.col("month_num").asc())
    return avg.select(
        "category",
        F.col("month_num").cast("int").alias("month_num"),
        round_ratio(F.col("cents"), F.col("years") * 100).alias("avg_revenue_usd"),
        F.rank().over(w).cast("int").alias("month_rank_in_category"),
    ).orderBy(F.col("category").asc_nulls_first(), "month_rank_in_category", "month_num")


def customer_orders(se: DataFrame) -> DataFrame:
    """Distinct orders per customer key (a NULL key is one group)."""
    pairs = se.select("customer_key", "order_number").distinct()
    return pairs.groupBy("customer_key").agg(F.count("order_number").alias("orders"))


def customer_repeat_rate(se: DataFrame, min_orders: int = 2) -> DataFrame:
    """One row: buying customers, those with at least ``min_orders`` distinct orders, and the share.

    With no lines the result is ``(0, NULL, NULL)``.
    """
    per_customer = customer_orders(se)
    totals = per_customer.agg(
        F.count("*").alias("customers_total"),
        F.sum(F.when(F.col("orders") >= min_orders, 1).otherwise(0)).cast("long").alias("customers_repeat"),
    )
    return totals.select(
        F.col("customers_total").cast("long"),
        "customers_repeat",
        round_ratio(F.col("customers_repeat") * 100, F.col("customers_total")).alias("repeat_pct"),
    )


def _customer_month_pairs(se: DataFrame) -> DataFrame:
    return se.where(F.col("customer_key").isNotNull()).select("customer_key", month_column()).distinct()


def first_months(history: DataFrame) -> DataFrame:
    """Each customer's first order month (``first_month``), from enriched lines."""
    return _customer_month_pairs(history).groupBy("customer_key").agg(F.min("month_start").alias("first_month"))


def customer_months(se: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Distinct (customer_key, month_start) pairs with the customer's first month as ``first_month``.

    The pairs are deduplicated with map-side partial aggregation, so a hot customer sends at
    most one row per month from each task; the first month is then a window over the key.
    With ``history`` (the unfiltered lines behind a filtered ``se``), first months come from
    the history instead, so a date filter does not turn returning buyers into new ones.
    """
    pairs = _customer_month_pairs(se)
    if history is None:
        return pairs.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_key")))
    return pairs.join(first_months(history), "customer_key", "inner")


def _months_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def cohort_grid(se: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(cohort_month, cohort_age_mo, active_customers, cohort_size) for every age with activity.

    With ``history`` (the unfiltered lines behind a filtered ``se``), cohorts and cohort
    sizes come from the history: a cohort's size is the number of customers whose first
    order falls in its month, all of whom are active at age 0.
    """
    cm = customer_months(se, history)
    grid = cm.groupBy(
        F.col("first_month").alias("cohort_month"),
        _months_between(F.col("first_month"), F.col("month_start")).alias("cohort_age_mo"),
    ).agg(F.count("*").alias("active_customers"))
    if history is None:
        size = F.max(F.when(F.col("cohort_age_mo") == 0, F.col("active_customers"))).over(
            Window.partitionBy("cohort_month")
        )
        return grid.withColumn("cohort_size", size)
    sizes = first_months(history).groupBy(F.col("first_month").alias("cohort_month")).agg(
        F.count("*").alias("cohort_size")
    )
    return grid.join(sizes, "cohort_month", "inner")


def cohort_retention(se: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Active customers by months since their first order, per monthly cohort, with retention %.

    ``history`` is as in :func:`cohort_grid`.
    """
    return cohort_grid(se, history).select(
        "cohort_month",
        "cohort_age_mo",
        F.col("active_customers").cast("long"),
        round_ratio(F.col("active_customers") * 100, F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "cohort_age_mo")


def store_performance(se: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and revenue per square metre of each selling store, ranked within its country.

    Lines are summed per store key before the second store join, so the join and the ranking
    windows see one row per store. Productivity ranks by ``cents / area`` as a double, which
    orders and ties exactly while cents times area stays below 2^50.
    """
    per_key = se.groupBy("store_key").agg(F.sum(revenue()).alias("revenue"))
    st = sized_broadcast(stores.select("store_key", "country", "state", "square_meters"))
    groups = per_key.join(st, "store_key", "inner").groupBy(
        "store_key", "country", "state", "square_meters"
    ).agg(F.sum("revenue").alias("revenue"))
    area = F.col("square_meters")
    cents = _cents()
    productivity = F.when(area != 0, cents.cast("double") / area.cast("double"))
    by_country = Window.partitionBy("country")
    return groups.select(
        "country",
        F.col("revenue").cast("decimal(20,2)").alias("revenue_usd"),
        "square_meters",
        round_ratio(cents, area * 100).alias("revenue_per_sqm"),
        F.rank().over(by_country.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias(
            "revenue_rank_in_country"
        ),
        F.rank().over(by_country.orderBy(productivity.desc_nulls_last())).cast("int").alias(
            "productivity_rank_in_country"
        ),
    ).orderBy(F.col("country").asc_nulls_first(), "revenue_rank_in_country")


def channel_monthly_revenue(se: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue of the online and physical channels with a running total per channel.

    The channel comes from a second store join: ``Online`` when that row's state is exactly
    ``Online``, else ``Physical`` (NULL state included).
    """
    per_key = se.groupBy("store_key", month_column()).agg(F.sum(revenue()).alias("revenue"))
    st = sized_broadcast(stores.select("store_key", "state"))
    channel = F.when(F.col("state") == "Online", "Online").otherwise("Physical").alias("channel")
    monthly = per_key.join(st, "store_key", "inner").groupBy(channel, "month_start").agg(
        F.sum("revenue").alias("revenue")
    )
    running = F.sum("revenue").over(
        Window.partitionBy("channel").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        "channel",
        "month_start",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_money(running).alias("running_total_usd"),
    ).orderBy("channel", "month_start")


def store_channel_delivery_times(se: DataFrame) -> DataFrame:
    """Mean and quartile delivery days per channel and order month.

    Lines are counted per number of days first, so the exact quartiles weigh a few counts.
    """
    channel = F.when(F.col("state") == "Online", "Online").otherwise("Physical").alias("channel")
    days = se.where(F.col("delivery_days").isNotNull()).groupBy(channel, month_column(), "delivery_days").agg(F.count("*").alias("n"))
    groups = days.groupBy("channel", "month_start").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("delivery_days") * F.col("n")).alias("total"),
        F.percentile("delivery_days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("quartiles"),
    )
    quartiles = [F.round(F.col("quartiles")[i].cast("decimal(20,4)"), 2).cast("decimal(20,2)").alias(f"p{p}_days") for i, p in enumerate((25, 50, 75))]
    return groups.select("channel", "month_start", "lines", round_ratio(F.col("total"), F.col("lines")).alias("avg_delivery_days"), *quartiles).orderBy("channel", "month_start")


def _mean_of_means(sums: list[Column], counts: list[Column]) -> tuple[Column, Column]:
    """Numerator and denominator of the unweighted mean of the present ``sums[i] / counts[i]``.

    Absent entries (NULL count) are skipped; the result is an exact integer fraction.
    """
    present = [c.isNotNull() for c in counts]
    ns = [F.coalesce(c, F.lit(1)).cast("decimal(38,0)") for c in counts]
    ss = [F.when(p, s).otherwise(F.lit(0)).cast("decimal(38,0)") for p, s in zip(present, sums)]
    num = None
    for i, s in enumerate(ss):
        term = s
        for j, n in enumerate(ns):
            if j != i:
                term = (term * n).cast("decimal(38,0)")
        num = term if num is None else (num + term).cast("decimal(38,0)")
    den = sum((F.when(p, 1).otherwise(0) for p in present), F.lit(0)).cast("decimal(38,0)")
    for n in ns:
        den = (den * n).cast("decimal(38,0)")
    return num, den


def delivery_trends(se: DataFrame) -> DataFrame:
    """Average delivery days by order month with month-on-month change and a 3-month moving average.

    Means are kept as exact (sum, count) fractions; the change and the moving average are
    combined as fractions and rounded once.
    """
    monthly = se.where(F.col("delivered")).groupBy(month_column()).agg(
        F.sum("delivery_days").cast("decimal(38,0)").alias("s"), F.count("*").cast("decimal(38,0)").alias("n")
    )
    w = Window.orderBy("month_start")
    s0, n0 = F.col("s"), F.col("n")
    s1, n1 = F.lag("s", 1).over(w), F.lag("n", 1).over(w)
    s2, n2 = F.lag("s", 2).over(w), F.lag("n", 2).over(w)
    change_num = (s0 * n1).cast("decimal(38,0)") - (s1 * n0).cast("decimal(38,0)")
    ma_num, ma_den = _mean_of_means([s0, s1, s2], [n0, n1, n2])
    return monthly.select(
        "month_start",
        round_ratio(s0, n0).alias("avg_delivery_days"),
        round_ratio(change_num, (n0 * n1).cast("decimal(38,0)")).alias("mom_change_days"),
        round_ratio(ma_num, ma_den).alias("ma_3mo"),
    ).orderBy("month_start")


def new_vs_repeat_customers(
    se: DataFrame, stores: DataFrame, products: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Distinct new and returning buyers per month, store country and product category.

    A buyer is new in the calendar month of their first order (across all countries and
    categories; from ``history`` when ``se`` is a filtered slice of it) and returning in
    later months. Counts per cell do not add up to monthly buyers.
    """
    st = sized_broadcast(stores.select("store_key", "country"))
    pr = sized_broadcast(products.select("product_key", "category"))
    cells = (
        se.where(F.col("customer_key").isNotNull())
        .select("customer_key", "store_key", "product_key", month_column())
        .join(st, "store_key", "inner")
        .join(pr, "product_key", "inner")
        .select("month_start", "country", "category", "customer_key")
        .distinct()
    )
    if history is None:
        cells = cells.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_key")))
    else:
        cells = cells.join(first_months(history), "customer_key", "inner")
    status = F.when(F.col("month_start") == F.col("first_month"), NEW).otherwise(REPEAT).alias("status")
    classified = cells.select("month_start", "country", "category", "customer_key", status)
    return (
        classified.groupBy("month_start", "country", "category", "status")
        .agg(F.count("*").alias("customers"))
        .orderBy(
            "month_start",
            F.col("country").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
            "status",
        )
    )


# Scale used to carry exchange rates as exact decimals.
RATE_SCALE = 10


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Per (currency, month): the exact sum of the month's rate rows and their count.

    Every row counts, repeated, zero and negative rates included; rows without a date match
    no month.
    """
    return rates.where(F.col("date").isNotNull()).groupBy(
        "currency", month_start(F.col("date")).alias("month_start")
    ).agg(
        F.sum(F.col("exchange").cast(f"decimal(20,{RATE_SCALE})")).alias("fx_sum"),
        F.count("exchange").alias("fx_rows"),
    )


def fx_monthly_rows(se: DataFrame, stores: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue per (store country, currency_code, month_start) with the month's rate sum and count.

    Lines are summed per store key first, so the second store join sees aggregated rows; the
    rate table (one row per currency and month) is broadcast after a size check. The join on
    currency is exact: case and spaces matter. Revenue rows without a rate keep NULL rates.
    """
    per_key = se.groupBy("store_key", "currency_code", month_column()).agg(F.sum(revenue()).alias("revenue"))
    st = sized_broadcast(stores.select("store_key", "country"))
    month_rev = per_key.join(st, "store_key", "inner").groupBy("country", "currency_code", "month_start").agg(
        F.sum("revenue").alias("revenue")
    )
    fx = sized_broadcast(monthly_rates(rates)).withColumnRenamed("month_start", "fx_month")
    joined = month_rev.join(
        fx,
        (month_rev["currency_code"] == fx["currency"]) & (month_rev["month_start"] == fx["fx_month"]),
        "left",
    )
    return joined.select("country", "currency_code", "month_start", "revenue", "fx_sum", "fx_rows")


def fx_revenue_monthly(se: DataFrame, stores: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly USD revenue per store country and currency, converted at the month's mean rate.

    ``avg_fx`` is the mean rate to 6 places; the local estimate multiplies revenue by the
    unrounded mean. Every revenue row is kept; without rates both are NULL.
    """
    rows = fx_monthly_rows(se, stores, rates)
    fx_units = money_units(F.col("fx_sum"), RATE_SCALE)
    n = F.col("fx_rows").cast("decimal(38,0)")
    scale = 10**RATE_SCALE
    return rows.select(
        "country",
        "currency_code",
        "month_start",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_ratio(fx_units, n * scale, 6).alias("avg_fx"),
        round_ratio((_cents() * fx_units).cast("decimal(38,0)"), n * (100 * scale)).alias("revenue_local_est"),
    ).orderBy(F.col("country").asc_nulls_first(), F.col("currency_code").asc_nulls_first(), "month_start")
