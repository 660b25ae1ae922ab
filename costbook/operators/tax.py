"""What the income-tax return asks for: holdings at cost, income, gains and the tax due on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.operators.cost_basis import cost_basis
from costbook.operators.holdings import discrimination
from costbook.operators.reports import realized_profit

POSITION = ("portfolio_id", "ticker")
HOME_CURRENCY = "BRL"
DOLLAR_COIN = "USDT"


def _state_on(day: Column) -> Column:
    """Average price and quantity after the last trade up to ``day``."""
    by_then = F.coalesce(F.col("date") <= day, F.lit(True))
    return F.max_by(F.struct("avg_price", "current_quantity"), F.when(by_then, F.struct(F.col("date").isNotNull(), "date", "seq")))


def year_end_states(scanned: DataFrame, key: tuple[str, ...], year: int) -> DataFrame:
    """``quantity_old, cost_old, quantity_current, cost_current`` on the last days of the year before and of ``year``.

    ``scanned`` has the state after every trade; a row without a date is an
    opening state. Quantities of 0 or less count as 0, and keys without any
    quantity on both days have no row.
    """
    days = {"old": F.make_date(F.lit(year - 1), F.lit(12), F.lit(31)), "current": F.make_date(F.lit(year), F.lit(12), F.lit(31))}
    states = scanned.groupBy(*key).agg(*[_state_on(day).alias(name) for name, day in days.items()])
    held = {name: F.when(F.col(f"{name}.current_quantity") > 0, F.col(f"{name}.current_quantity")).otherwise(0.0) for name in days}
    columns = [column for name in days for column in (
        F.coalesce(held[name], F.lit(0.0)).alias(f"quantity_{name}"),
        F.coalesce(held[name] * F.col(f"{name}.avg_price"), F.lit(0.0)).alias(f"cost_{name}"),
    )]
    return states.select(*key, *columns).where("quantity_old > 0 or quantity_current > 0")


def tax_return(scanned: DataFrame, seeds: DataFrame, income: DataFrame, year: int) -> DataFrame:
    """Holdings at cost on both year ends, the year's income by type and its realised profit, one row for each."""
    none = F.lit(None).cast("string")
    opening = seeds.select(*POSITION, F.col("seed_avg_price").alias("avg_price"), F.col("seed_quantity").alias("current_quantity"))
    states = scanned.select(*POSITION, "date", "seq", "avg_price", "current_quantity").unionByName(opening, allowMissingColumns=True)
    holdings = year_end_states(states, POSITION, year).select(
        "portfolio_id", F.lit("holding").alias("section"), none.alias("type"), "ticker",
        discrimination(F.col("ticker"), F.col("quantity_current")).alias("discrimination"),
        F.col("cost_old").alias("value_old"), F.col("cost_current").alias("value_current"),
    )
    received = income.where(F.year("date") == year).groupBy("portfolio_id", "type", "ticker").agg(
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value_current")
    )
    earned = received.withColumn("section", F.lit("income"))
    profit = realized_profit(scanned, year).withColumnRenamed("profit", "value_current").withColumn("section", F.lit("profit"))
    return holdings.unionByName(earned, allowMissingColumns=True).unionByName(profit, allowMissingColumns=True)


def stock_gains_tax(scanned: DataFrame, exempt: float, rate: float) -> DataFrame:
    """Tax on each portfolio's sales by month.

    Profits of months with sales up to ``exempt`` are free. Losses carry over
    until later taxable profits use them up. The loss left after a month is
    the running sum of losses less profits, lifted so that it never falls
    below 0: its distance from its lowest point so far.
    """
    sold = scanned.where("quantity < 0").groupBy("portfolio_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.col("price") * -F.col("quantity")).alias("sales"),
        F.sum(-F.col("quantity") * (F.col("price") - F.col("avg_price")) - F.col("taxes")).alias("profit"),
    )
    counted = F.when((F.col("profit") > 0) & (F.col("sales") <= exempt), 0.0).otherwise(F.col("profit"))
    by_month = Window.partitionBy("portfolio_id").orderBy("month")
    losses = sold.withColumn("counted", counted).withColumn("_sum", F.sum(-F.col("counted")).over(by_month))
    losses = losses.withColumn("loss_carried", F.col("_sum") - F.least(F.lit(0.0), F.min("_sum").over(by_month)))
    before = F.coalesce(F.lag("loss_carried").over(by_month), F.lit(0.0))
    taxed = losses.withColumn("taxable", F.greatest(F.col("counted") - before, F.lit(0.0)))
    return taxed.select("portfolio_id", "month", "sales", "profit", "taxable", (F.col("taxable") * rate).alias("tax"), "loss_carried")


def _daily(quotes: DataFrame, last: Column) -> DataFrame:
    """``asset, date, value`` of each series on every day from its first quote to ``last``."""
    following = F.lead("date").over(Window.partitionBy("asset").orderBy("date"))
    until = quotes.withColumn("until", F.least(F.coalesce(F.date_sub(following, 1), last), last)).where("date <= until")
    return until.select("asset", F.explode(F.sequence("date", "until")).alias("date"), "value")


def _converted(amounts: DataFrame, quotes: DataFrame, currency: str, asset: Column, last: Column, name: str, tasks: list[int]) -> DataFrame:
    """``amounts`` with the value of ``asset`` in ``currency`` on each row's date; before the first quote, that one."""
    known = quotes.where((F.col("currency") == currency) & F.col("value").isNotNull()).select("asset", "date", "value")
    daily = _daily(known, last).select(F.col("asset").alias("_asset"), "date", F.col("value").alias("_value"))
    first = known.groupBy(F.col("asset").alias("_asset")).agg(F.min_by("value", "date").alias("_first"))
    rows = amounts.withColumn("_asset", asset).repartition(*tasks, "_asset", "date").join(daily, ["_asset", "date"], "left").join(first, "_asset", "left")
    return rows.withColumn(name, F.coalesce("_value", "_first")).drop("_asset", "_value", "_first")


def crypto_declaration(swaps: DataFrame, rewards: DataFrame, quotes: DataFrame, year: int, partitions: int | None = None) -> DataFrame:
    """Every owner's coins at acquisition cost in reais on both year ends.

    A coin costs what was paid for it: the swap's amount in reais, else in
    dollar coins, else the paid amount at market quotes. A day's purchases of
    a coin count as one, before the day's payments with it. ``partitions`` is
    the number of tasks for each step, by default that of the session's shuffles.
    """
    tasks = [partitions] if partitions else []
    last = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    dated = swaps.where(F.col("date") <= last)
    in_dollars = F.col("paid_currency") == DOLLAR_COIN
    coin = F.when(in_dollars | (F.col("received_currency") == DOLLAR_COIN), F.lit(DOLLAR_COIN)).otherwise(F.col("paid_currency"))
    amount = F.when(in_dollars | (coin != DOLLAR_COIN), F.col("paid_amount")).otherwise(F.col("received_amount"))
    priced = _converted(dated.withColumn("_coin", coin), quotes, DOLLAR_COIN, F.col("_coin"), last, "_dollars", tasks)
    priced = _converted(priced, quotes, HOME_CURRENCY, F.lit("USD"), last, "_reais", tasks)
    dollars = F.when(coin == DOLLAR_COIN, 1.0).otherwise(F.col("_dollars"))
    cost = F.when(F.col("paid_currency") == HOME_CURRENCY, F.col("paid_amount")).when(F.col("paid_currency").isNotNull(), amount * dollars * F.col("_reais"))
    zero = F.lit(0.0)

    def move(currency: str, received: Column, paid: Column, cost: Column) -> Column:
        return F.struct(F.col(currency).alias("coin"), *[F.coalesce(x, zero).alias(name) for x, name in ((received, "bought"), (paid, "spent"), (cost, "cost"))])

    moves = priced.select("user_id", "date", F.inline(F.array(
        move("received_currency", F.col("received_amount"), zero, cost),
        move("paid_currency", zero, F.col("paid_amount"), zero),
        move("paid_taxes_currency", zero, F.col("paid_taxes_amount"), zero),
    ))).unionByName(rewards.where(F.col("date") <= last).select(
        "user_id", "date", F.col("currency").alias("coin"), F.coalesce("earning_amount", zero).alias("bought"), zero.alias("spent"), zero.alias("cost")
    ))
    by_day = ("user_id", "coin", "date")
    days = moves.where(F.col("coin") != HOME_CURRENCY).repartition(*tasks, *by_day).groupBy(*by_day).agg(*[F.sum(c).alias(c) for c in ("bought", "spent", "cost")])
    # sums of rounded amounts are what rounding the position after every step gives
    trades = days.select("user_id", "coin", "date", F.inline(F.array(
        F.struct(F.lit(1).cast("long").alias("seq"), F.round("bought", 8).alias("quantity"), zero.alias("price"), F.col("cost").alias("taxes")),
        F.struct(F.lit(2).cast("long").alias("seq"), F.round(-F.col("spent"), 8).alias("quantity"), zero.alias("price"), zero.alias("taxes")),
    )))
    key = ("user_id", "coin")
    states = cost_basis(trades, position=key, partitions=partitions).withColumn("current_quantity", F.round("current_quantity", 8))
    return year_end_states(states.repartition(*tasks, *key), key, year).select(*key, "quantity_old", "cost_old", "quantity_current", "cost_current")
