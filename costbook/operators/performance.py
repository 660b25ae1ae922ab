"""How portfolios do over time, where they are heading, and trades whose price can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.operators.valuation import HOME_CURRENCY, monthly_quotes

HORIZONS = {"3_years": 36, "5_years": 60, "10_years": 120}


def monthly_returns(holdings: DataFrame, quotes: DataFrame, first: str, last: str) -> DataFrame:
    """``portfolio_id, month, return`` by price alone: what was held at a month's end, valued then and a month later."""
    prices = monthly_quotes(quotes.where(F.col("currency") == HOME_CURRENCY), first, last)
    after = F.lead("value").over(Window.partitionBy("asset").orderBy("month"))
    prices = prices.select(F.col("asset").alias("ticker"), "month", F.col("value").alias("price"), after.alias("later")).where("later is not null")
    values = holdings.join(prices, ["ticker", "month"]).groupBy("portfolio_id", "month").agg(
        F.sum(F.col("current_quantity") * F.col("price")).alias("before"), F.sum(F.col("current_quantity") * F.col("later")).alias("after")
    )
    return values.where("before <> 0").select("portfolio_id", F.add_months("month", 1).alias("month"), (F.col("after") / F.col("before") - 1).alias("return"))


def portfolio_health(returns: DataFrame) -> DataFrame:
    """Total return, yearly volatility and deepest fall of each portfolio from its monthly returns."""
    so_far = Window.partitionBy("portfolio_id").orderBy("month")
    level = returns.withColumn("level", F.product(1 + F.col("return")).over(so_far))
    highest = F.greatest(F.lit(1.0), F.max("level").over(so_far))
    return level.withColumn("fall", 1 - F.col("level") / highest).groupBy("portfolio_id").agg(
        F.count("*").alias("months"), (F.max_by("level", "month") - 1).alias("total_return"),
        (F.when(F.count("*") > 1, F.stddev_samp("return")) * F.sqrt(F.lit(12.0))).alias("volatility"), F.max("fall").alias("max_drawdown"),
    )


def wealth_projection(health: DataFrame, valued: DataFrame, trades: DataFrame, month: str) -> DataFrame:
    """Each portfolio's value ahead, if it grows as it did so far and purchases go on as in the last twelve months.

    ``valued`` holds the market value of today's positions; ``trades`` are all
    trades with their price.
    """
    start = F.lit(month).cast("date")
    worth = valued.where("quantity > 0").groupBy("portfolio_id").agg(F.sum("market_value").alias("worth"))
    recent = trades.where(F.trunc("date", "month").between(F.add_months(start, -11), F.trunc(start, "month")))
    added = recent.groupBy("portfolio_id").agg((F.sum(F.col("price") * F.col("quantity")) / 12).alias("added"))
    horizons = F.array(
        F.struct(F.lit("end_of_year").alias("horizon"), (12 - F.month(start)).cast("long").alias("months_ahead")),
        *[F.struct(F.lit(name).alias("horizon"), F.lit(ahead).cast("long").alias("months_ahead")) for name, ahead in HORIZONS.items()],
    )
    known = health.join(worth, "portfolio_id", "left").join(added, "portfolio_id", "left").select(
        "portfolio_id", F.inline(horizons), F.coalesce("worth", F.lit(0.0)).alias("current_value"),
        (F.pow(1 + F.col("total_return"), 1 / F.col("months")) - 1).alias("growth"), F.coalesce("added", F.lit(0.0)).alias("contribution"),
    )
    steps = F.aggregate(
        F.sequence(F.lit(1), F.greatest("months_ahead", F.lit(1))), F.col("current_value"), lambda value, _: value * (1 + F.col("growth")) + F.col("contribution")
    )
    return known.withColumn("projected_value", F.when(F.col("months_ahead") > 0, steps).otherwise(F.col("current_value")))


def suspect_prices(trades: DataFrame, quotes: DataFrame, factor: float, days: int) -> DataFrame:
    """Trades without a price, or with one that is over ``factor`` times above or below the market's.

    A trade is compared with its ticker's latest quote up to ``days`` days
    old. Each quote is listed for the days on which it is the latest, so
    trades find theirs by an equality join.
    """
    known = quotes.where((F.col("currency") == HOME_CURRENCY) & (F.col("value") > 0))
    following = F.lead("date").over(Window.partitionBy("asset").orderBy("date"))
    daily = known.withColumn("until", F.least(F.date_add("date", days), F.date_sub(following, 1))).select(
        F.col("asset").alias("ticker"), F.explode(F.sequence("date", "until")).alias("date"), F.col("date").alias("quote_date"), F.col("value").alias("quote")
    )
    price = F.col("price")
    reason = F.when(price <= 0, "no_price").when(price > F.col("quote") * factor, "too_high").when(price < F.col("quote") / factor, "too_low")
    return trades.join(daily, ["ticker", "date"], "left").select(
        "portfolio_id", "seq", "ticker", "date", "quantity", "price", "quote_date", "quote", reason.alias("reason")
    ).where("reason is not null")
