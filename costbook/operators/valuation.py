"""Positions at market prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOME_CURRENCY = "BRL"
POSITION = ("portfolio_id", "ticker")


def latest_quotes(quotes: DataFrame, date: str) -> DataFrame:
    """``asset, quote_date, price``: each asset's latest known value in the home currency up to ``date``."""
    known = quotes.where((F.col("currency") == HOME_CURRENCY) & F.col("value").isNotNull() & (F.col("date") <= F.lit(date).cast("date")))
    return known.groupBy("asset").agg(F.max("date").alias("quote_date"), F.max_by("value", "date").alias("price"))


def market_value(positions: DataFrame, quotes: DataFrame, date: str, currency: str = HOME_CURRENCY) -> DataFrame:
    """Cost and market value of every open position (``portfolio_id, ticker, avg_price, current_quantity``).

    Quotes count however old they are; a position without one keeps its row
    with null values. Amounts in another currency are divided by its latest
    quote, and null if it has none.
    """
    latest = latest_quotes(quotes, date)
    open_positions = positions.where("current_quantity <> 0")
    valued = open_positions.join(latest.withColumnRenamed("asset", "ticker"), "ticker", "left")
    if currency == HOME_CURRENCY:
        rate = F.lit(1.0)
    else:
        found = latest.where(F.col("asset") == currency).first()
        rate = F.lit(found["price"] if found else None).cast("double")
    quantity, average, price = F.col("current_quantity"), F.col("avg_price") / rate, F.col("price") / rate
    return valued.select(
        "portfolio_id", "ticker", quantity.alias("quantity"), average.alias("avg_price"), (average * quantity).alias("cost"),
        "quote_date", price.alias("price"), (price * quantity).alias("market_value"),
    )


def _total(value: str | Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def profit_summary(trades: DataFrame, seeds: DataFrame, income: DataFrame, valued: DataFrame) -> DataFrame:
    """Money put into and taken out of every position, and its return at market value.

    ``valued`` holds the ``market_value`` of open positions; a closed one is
    worth 0. Without a quote, an open position's profits are unknown (null).
    """
    none = F.lit(0.0)
    amount = F.col("price") * F.col("quantity")
    flows = (
        trades.select(
            *POSITION, F.when(F.col("quantity") > 0, amount).otherwise(none).alias("invested"),
            F.when(F.col("quantity") < 0, -amount).otherwise(none).alias("proceeds"), F.col("taxes").alias("fees"), none.alias("income"),
        )
        .unionByName(seeds.select(*POSITION, (F.col("seed_avg_price") * F.col("seed_quantity")).alias("invested"), none.alias("proceeds"), none.alias("fees"), none.alias("income")))
        .unionByName(income.select(*POSITION, none.alias("invested"), none.alias("proceeds"), none.alias("fees"), F.col("value").alias("income")))
    )
    totals = flows.groupBy(*POSITION).agg(*[_total(c).alias(c) for c in ("invested", "proceeds", "fees", "income")])
    is_open = F.col("open").isNotNull()
    joined = totals.join(valued.select(*POSITION, "market_value", F.lit(True).alias("open")), list(POSITION), "left")
    gross = F.col("market_value") + F.col("proceeds") - F.col("invested")
    return (
        joined.withColumn("market_value", F.when(is_open, F.col("market_value")).otherwise(none)).drop("open")
        .withColumn("gross_profit", gross)
        .withColumn("net_profit", F.col("gross_profit") - F.col("fees"))
        .withColumn("profit_with_income", F.col("gross_profit") + F.col("income"))
        .withColumn("roi", F.when(F.col("invested") > 0, F.col("net_profit") / F.col("invested")))
    )


def each_month(changes: DataFrame, key: tuple[str, ...], first: str, last: str) -> DataFrame:
    """The state of every key at the end of each month from ``first`` to ``last``.

    ``changes`` has the columns of ``key``, ``month`` (first day; null for a
    state before all others) and the state after that month's last change. A
    state holds until the month of the next one, so no range join is needed.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    following = F.lead("month").over(Window.partitionBy(*key).orderBy(F.col("month").asc_nulls_first()))
    held = changes.withColumn("_until", F.least(end, F.add_months(following, -1)))
    held = held.withColumn("_from", F.greatest(start, "month")).where("_from <= _until")
    return held.withColumn("month", F.explode(F.expr("sequence(_from, _until, interval 1 month)"))).drop("_from", "_until")


def monthly_holdings(scanned: DataFrame, seeds: DataFrame, first: str, last: str) -> DataFrame:
    """``portfolio_id, ticker, month, avg_price, current_quantity`` of every position held at a month's end."""
    closing = scanned.groupBy(*POSITION, F.trunc("date", "month").alias("month")).agg(
        F.max_by(F.struct("avg_price", "current_quantity"), F.struct("date", "seq")).alias("state")
    )
    opening = seeds.select(
        *POSITION, F.lit(None).cast("date").alias("month"),
        F.struct(F.col("seed_avg_price").alias("avg_price"), F.col("seed_quantity").alias("current_quantity")).alias("state"),
    )
    states = closing.unionByName(opening).select(*POSITION, "month", "state.*")
    return each_month(states, POSITION, first, last).where("current_quantity > 0")


def monthly_quotes(quotes: DataFrame, first: str, last: str) -> DataFrame:
    """``asset, currency, month, value``: each series' latest known value at the end of every month."""
    latest = quotes.where("value is not null").groupBy("asset", "currency", F.trunc("date", "month").alias("month")).agg(
        F.max_by("value", "date").alias("value")
    )
    return each_month(latest, ("asset", "currency"), first, last)


def allocation_shares(holdings: DataFrame, quotes: DataFrame, first: str, last: str) -> DataFrame:
    """Value of each monthly holding and its share of the portfolio's known values that month."""
    prices = monthly_quotes(quotes.where(F.col("currency") == HOME_CURRENCY), first, last)
    valued = holdings.join(prices.select(F.col("asset").alias("ticker"), "month", F.col("value").alias("price")), ["ticker", "month"], "left")
    valued = valued.withColumn("value", F.col("price") * F.col("current_quantity"))
    whole = F.sum("value").over(Window.partitionBy("portfolio_id", "month"))
    return valued.select("portfolio_id", F.col("month").alias("year_month"), "ticker", "value", F.try_divide("value", whole).alias("share"))


def index_comparison(holdings: DataFrame, quotes: DataFrame, benchmarks: list[tuple[str, str]], first: str, last: str) -> DataFrame:
    """Cost of each portfolio and level of each benchmark by month, both 100 in their first common month.

    Series in ``prc`` are percentages earned per period and compound; others are index levels.
    """
    chosen = quotes.where(F.struct("asset", "currency").isin([F.struct(F.lit(a), F.lit(c)) for a, c in benchmarks]))
    rates = chosen.where("currency = 'prc' and value is not null")
    growth = rates.groupBy("asset", "currency", F.trunc("date", "month").alias("month")).agg(F.product(1 + F.col("value") / 100).alias("growth"))
    so_far = Window.partitionBy("asset", "currency").orderBy("month")
    compounded = growth.select("asset", "currency", "month", F.product("growth").over(so_far).alias("value"))
    levels = monthly_quotes(chosen.where("currency <> 'prc'"), first, last).unionByName(each_month(compounded, ("asset", "currency"), first, last))

    costs = holdings.groupBy("portfolio_id", "month").agg(F.sum(F.col("avg_price") * F.col("current_quantity")).alias("cost"))
    # months without holdings cost nothing but keep their row
    by_month = costs.groupBy("portfolio_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "cost"))).alias("costs"))
    months = by_month.withColumn("month", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))))
    rows = months.select("portfolio_id", "month", F.coalesce(F.col("costs")[F.col("month")], F.lit(0.0)).alias("cost")).join(levels, "month")

    series = Window.partitionBy("portfolio_id", "asset", "currency")
    base = F.min(F.when(F.col("cost") > 0, F.struct("month", "cost", "value"))).over(series)
    return rows.withColumn("base", base).where("month >= base.month").select(
        "portfolio_id", "asset", "currency", "month", "cost",
        (100 * (F.col("cost") / F.col("base.cost"))).alias("portfolio_index"),
        (100 * F.try_divide("value", "base.value")).alias("benchmark_index"),
    )


def crypto_portfolio(swaps: DataFrame, rewards: DataFrame, quotes: DataFrame, date: str) -> DataFrame:
    """Every owner's coins on ``date``: quantity, dollar price and value, mean purchase price and share.

    Purchases paid in reais count at the day's latest dollar quote; those
    before the first quote are left out of the mean. Deposits and withdrawals
    only move coins, so they change nothing.
    """
    day = F.lit(date).cast("date")
    known = quotes.where(F.col("value").isNotNull() & (F.col("date") <= day))
    dollar = known.where((F.col("asset") == "USD") & (F.col("currency") == HOME_CURRENCY)).select("date", F.col("value").alias("dollar"))
    following = F.lead("date", 1, None).over(Window.orderBy("date"))  # one series: a row for each day
    dollar = dollar.withColumn("until", F.coalesce(F.date_sub(following, 1), day)).select(F.explode(F.sequence("date", "until")).alias("date"), "dollar")

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    paid = F.when(F.col("paid_currency") == "USDT", amount("paid_amount")).when(
        F.col("paid_currency") == HOME_CURRENCY, F.try_divide(amount("paid_amount"), F.col("dollar"))
    )
    moves = F.array(
        F.struct(F.col("received_currency").alias("coin"), amount("received_amount").alias("change"), paid.alias("paid"), F.when(paid.isNotNull(), amount("received_amount")).alias("bought")),
        *[
            F.struct(F.col(f"{part}_currency").alias("coin"), (-amount(f"{part}_amount")).alias("change"), F.lit(None).cast("double").alias("paid"), F.lit(None).cast("double").alias("bought"))
            for part in ("paid", "paid_taxes")
        ],
    )
    # broadcast, since it has a row for each day only: the swaps are neither shuffled nor sorted for it
    changes = swaps.where(F.col("date") <= day).join(F.broadcast(dollar), "date", "left").select("user_id", F.inline(moves))
    earned = rewards.where(F.col("date") <= day).select("user_id", F.col("currency").alias("coin"), amount("earning_amount").alias("change"))
    coins = (
        changes.unionByName(earned, allowMissingColumns=True).where(F.col("coin") != HOME_CURRENCY)
        .groupBy("user_id", "coin").agg(F.sum("change").alias("quantity"), F.try_divide(F.sum("paid"), F.sum("bought")).alias("mean_price"))
    )
    prices = known.where("currency = 'USDT'").groupBy(F.col("asset").alias("coin")).agg(F.max_by("value", "date").alias("quote"))
    valued = coins.join(prices, "coin", "left").withColumn("price", F.when(F.col("coin") == "USDT", 1.0).otherwise(F.col("quote")))
    valued = valued.withColumn("total_value", F.col("quantity") * F.col("price"))
    positive = F.when(F.col("total_value") > 0, F.col("total_value"))
    return valued.select(
        "user_id", "coin", "quantity", "price", "total_value", "mean_price",
        (positive / F.sum(positive).over(Window.partitionBy("user_id"))).alias("allocation"),
    )
