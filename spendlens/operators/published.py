"""Tables that others read: statements, a spending cube, ranks among peers, merchants and converted amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.keys import join_on
from spendlens.operators.rollups import with_time_and_amount
from spendlens.operators.running import running_totals
from spendlens.operators.windows import BUCKET, with_density_buckets

CUBE_DIMENSIONS = ("month", "category", "channel", "state")


def statement_lines(ledger: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Every transaction with its line on the account's monthly statement and the account's running total.

    Lines follow the timestamp, then the tx_id. Each account's time span is cut
    into slices of about ``target_rows`` rows that are summed on their own, so
    an account of any size is spread over tasks; slice totals carry the rest.
    """
    rows = (with_time_and_amount(ledger)
            .select("account_id", F.trunc("timestamp", "month").alias("statement_month"), "tx_id", "timestamp", "merchant", "amount"))
    rows = with_density_buckets(rows, ["account_id"], "timestamp", target_rows)
    piece = ["account_id", "statement_month", BUCKET]
    # The last two only settle rows that repeat a tx_id.
    order = Window.partitionBy(*piece).orderBy("timestamp", "tx_id", "amount", "merchant")
    pieces = Window.partitionBy("account_id").orderBy("statement_month", BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    of_month = Window.partitionBy("account_id", "statement_month").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*piece).agg(F.sum("amount").alias("total"), F.count("*").alias("lines"))
               .select(*piece, F.coalesce(F.sum("total").over(pieces), F.lit(0)).alias("total_before"),
                       F.coalesce(F.sum("lines").over(of_month), F.lit(0)).alias("lines_before")))
    numbered = rows.withColumns({"line": F.row_number().over(order),
                                 "running_total": F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    return join_on(numbered, earlier, piece).select(
        "account_id", "statement_month", (F.col("line") + F.col("lines_before")).alias("line"), "tx_id", "timestamp", "merchant",
        "amount", (F.col("running_total") + F.col("total_before")).cast("decimal(25,2)").alias("running_total"))


def spending_cube(ledger: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """Total, count and active accounts for every combination of month, category, channel and state, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are NULL there.
    Rows are summed per account first. Then each task makes the 16 subtotals of
    whole accounts, about ``task_rows`` rows at most, so it holds few of them
    however large the ledger is, and passes on one row per combination.
    """
    rows = with_time_and_amount(ledger).withColumn("month", F.trunc("timestamp", "month"))
    per_account = rows.groupBy(*CUBE_DIMENSIONS, "account_id").agg(F.sum("amount").alias("total"), F.count("*").alias("n"))
    tasks = max(ledger.sparkSession.sparkContext.defaultParallelism, ledger.count() // task_rows + 1)
    subsets = [[d for i, d in enumerate(CUBE_DIMENSIONS) if chosen >> i & 1] for chosen in range(1 << len(CUBE_DIMENSIONS))]
    cells = F.array(*[F.struct(F.lit(",".join(subset)).alias("grouped_by"),
                               *[F.when(F.lit(d in subset), F.col(d)).alias(d) for d in CUBE_DIMENSIONS]) for subset in subsets])
    cell = ["grouped_by", *CUBE_DIMENSIONS]
    return (per_account.repartition(tasks, "account_id").select("account_id", "total", "n", F.inline(cells))
            .groupBy(*cell, "account_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .groupBy(*cell).agg(F.sum("total").cast("decimal(25,2)").alias("total_amount"), F.sum("n").alias("transaction_count"),
                                F.count("account_id").alias("active_accounts")))


def peer_spending_rank(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and category, the share of same-persona accounts that spend less, and their median.

    Ranks are running counts over value ranges, so no task sorts all accounts
    of a persona. An account listed several times has its first persona by name.
    """
    group = ["category", "persona"]
    spending = (ledger.where("amount is not null and category is not null").groupBy("account_id", F.lower("category").alias("category"))
                .agg(F.sum("amount").cast("decimal(25,2)").alias("spending"))
                .join(accounts.groupBy("account_id").agg(F.min("persona").alias("persona")), "account_id"))
    amounts = running_totals(spending.groupBy(*group, "spending").agg(F.count("*").alias("n")), [*group, "spending"], {"upto": F.col("n")})
    peers = amounts.groupBy(*group).agg(F.sum("n").alias("peers"), F.min(F.col("upto") - F.col("n")).alias("before"))
    ranked = join_on(amounts, peers, group).withColumn("lower", F.col("upto") - F.col("n") - F.col("before"))

    def at(position: str) -> Column:
        place = F.floor(F.expr(position))
        return F.max(F.when((F.col("lower") <= place) & (place < F.col("lower") + F.col("n")), F.col("spending")))

    medians = ranked.groupBy(*group).agg(((at("(peers - 1) / 2") + at("peers / 2")).cast("double") / 2).alias("peer_median"))
    ranked = join_on(ranked.select(*group, "spending", "peers", "lower"), medians, group)
    return join_on(spending, ranked, [*group, "spending"]).select(
        "account_id", "category", "persona", "spending", "peers", "peer_median",
        F.when(F.col("peers") > 1, 100.0 * F.col("lower") / (F.col("peers") - 1)).alias("percentile"))


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def resolved_merchant_texts(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each distinct merchant text with its rows and its directory entry (NULL when none matches).

    An entry matches when the text is its name, or goes on after it with a
    space; case and outer spaces do not count. The longest name wins, then the
    smallest merchant_id. The text's beginnings up to each space are looked up
    by equality, so the directory may be of any size.
    """
    texts = ledger.where("merchant is not null").groupBy("merchant").agg(F.count("*").alias("row_count"))
    names = (merchants.select(_plain("merchant_name").alias("name"), F.struct("merchant_id", "merchant_name").alias("entry"))
             .where("name != ''").groupBy("name").agg(F.min("entry").alias("entry")))
    words = F.split(_plain("merchant"), " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    found = (texts.select("merchant", F.explode(beginnings).alias("name")).join(names, "name")
             .groupBy("merchant").agg(F.max_by("entry", F.length("name")).alias("entry")))
    return texts.join(found, "merchant", "left").select("merchant", "row_count", "entry.*")


def _currency(name: str) -> Column:
    return F.upper(F.trim(name))


def converted_amounts(ledger: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction's amount in its account's base currency at the latest rate on or before its day.

    ``rates`` (currency, date, price) may have gaps; of several prices for a day
    the highest counts. The rate of each currency and day that occurs is found
    once. Without a timestamp, an amount or a rate the converted amount is NULL.
    """
    base = accounts.groupBy("account_id").agg(F.min(_currency("base_currency")).alias("to_currency"))
    rows = (ledger.join(base, "account_id", "left")
            .select("tx_id", "amount", _currency("currency").alias("from_currency"), "to_currency", F.to_date("timestamp").alias("date")))
    needed = (rows.select(F.explode(F.array("from_currency", "to_currency")).alias("currency"), "date").distinct()
              .where("currency is not null and date is not null").withColumn("price", F.lit(None).cast("double")))
    so_far = Window.partitionBy("currency").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    prices = (needed.union(rates.select(_currency("currency"), "date", F.col("price").cast("double")))
              .groupBy("currency", "date").agg(F.max("price").alias("price"))
              .withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("price is not null"))
    for side in ("from", "to"):
        rows = rows.join(prices.select(F.col("currency").alias(f"{side}_currency"), "date", F.col("price").alias(f"{side}_price")),
                         [f"{side}_currency", "date"], "left")
    # The same price on both sides leaves the amount exactly as it is.
    return rows.select("tx_id", "amount", "from_currency", "to_currency", (
        F.col("amount").cast("double") * F.when(F.col("from_currency") == F.col("to_currency"), F.col("from_price") / F.col("from_price"))
        .otherwise(F.col("from_price") / F.col("to_price"))).alias("converted_amount"))


def currencies_without_rate(converted: DataFrame, rates: DataFrame) -> DataFrame:
    """Currencies of ``converted_amounts`` that ``rates`` does not list, with the number of rows they occur in."""
    used = converted.select(F.explode(F.array_distinct(F.array("from_currency", "to_currency"))).alias("currency"))
    return (used.where("currency is not null").groupBy("currency").agg(F.count("*").alias("row_count"))
            .join(rates.select(_currency("currency").alias("currency")), "currency", "left_anti"))
