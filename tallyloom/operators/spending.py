"""Spending reports over the ledger.

Window partitions and collected sets hold one entry per month or day, so their size is bounded by
the date range regardless of how many transactions an account has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bit_count,
    col,
    collect_set,
    count,
    datediff,
    floor,
    grouping_id,
    inline,
    lag,
    last,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions.amounts import (
    is_charge,
    is_credit,
    sum_or_zero,
    total_received,
    total_spent,
)
from tallyloom.functions.dates import (
    calendar_day,
    period_to_month_index,
    month_index_to_period,
)
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.fields import CREDIT_CARD, category_name, parse_installment
from tallyloom.operators.joins import SaltedGroups
from tallyloom.schemas import ACCOUNT

# Values of the installment column for a payment that is not split into installments.
SINGLE_PAYMENT_VALUES = ("", "1/1")


def _totals() -> list[Column]:
    return [
        count("*").alias("txn_count"),
        total_spent(col("value")).alias("spent"),
        total_received(col("value")).alias("received"),
    ]


def _with_month(df: DataFrame) -> DataFrame:
    """Add a ``month`` index and drop rows with an invalid settlement period."""
    parsed = with_columns_once(
        df, month=period_to_month_index(col("settlement_period"))
    )
    return parsed.filter(col("month").isNotNull())


def build_category_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up totals by period, category and subcategory.

    ``depth`` is the number of grouping columns used for each row.
    """
    levels = ("settlement_period", "category", "subcategory")
    # Pre-aggregate at the finest grain, because a rollup duplicates each input row once per level.
    leaf_totals = ledger.groupBy(*levels).agg(*_totals())
    sums = [
        zeroifnull(F.sum("txn_count")).alias("txn_count"),
        sum_or_zero(col("spent")).alias("spent"),
        sum_or_zero(col("received")).alias("received"),
    ]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    subtotals = leaf_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        depth, *sums
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for an empty ledger.
    grand_total = leaf_totals.agg(lit(0).alias("depth"), *sums)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return totals.select("depth", *levels, "txn_count", "spent", "received")


def build_yearly_pivot(ledger: DataFrame) -> DataFrame:
    """Pivot spending per owner, year and category into month columns ``m01`` to ``m12``."""
    monthly = (
        ledger.filter(is_charge(col("value")))
        .groupBy(
            "owner",
            category_name(col("category")).alias("category"),
            "settlement_period",
        )
        .agg(F.sum("value").alias("spent"))
    )
    month_cols = [
        sum_or_zero(when(col("month") % 12 == index, col("spent"))).alias(
            f"m{index + 1:02d}"
        )
        for index in range(12)
    ]
    year = floor(col("month") / 12).cast("int").alias("year")
    grouped = _with_month(monthly).groupBy("owner", year, "category")
    return grouped.agg(*month_cols, F.sum("spent").alias("total"))


def compute_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute monthly outflow and inflow per account, with running totals and prior-month spend."""
    monthly = _with_month(ledger.groupBy(*ACCOUNT, "settlement_period").agg(*_totals()))
    window = Window.partitionBy(*ACCOUNT).orderBy("month")
    is_consecutive = lag("month").over(window) == col("month") - 1
    return monthly.select(
        *ACCOUNT,
        "settlement_period",
        "spent",
        "received",
        F.sum("spent").over(window).alias("spent_to_date"),
        F.sum("received").over(window).alias("received_to_date"),
        when(is_consecutive, lag("spent").over(window)).alias("previous_spent"),
    )


def summarize_card_bills(ledger: DataFrame) -> DataFrame:
    """Aggregate totals per card bill. ``carried`` sums the installments of earlier purchases."""
    installment_no, num_installments = parse_installment(col("installment"))
    carried = total_spent(
        when(installment_no.between(2, num_installments), col("value"))
    ).alias("carried")
    billed = ledger.filter(
        (col("doc_type") == CREDIT_CARD) & col("payment_date").isNotNull()
    )
    return billed.groupBy("owner", "bank", "payment_date").agg(*_totals(), carried)


def detect_subscriptions(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a non-installment charge recurs at one price."""
    charge_key = ("owner", "bank", "description", "value")
    single_payments = ledger.filter(
        is_charge(col("value")) & col("installment").isin(*SINGLE_PAYMENT_VALUES)
    )
    months = col("months")
    recurring = (
        _with_month(single_payments)
        .groupBy(*charge_key)
        .agg(sort_array(collect_set("month")).alias("months"))
        .filter(size(months) >= min_months)
    )
    # Gaps and islands: a run starts where the previous month is absent and ends where the next is.
    run_starts = array_except(months, transform(months, lambda month: month + 1)).alias(
        "first"
    )
    run_ends = array_except(months, transform(months, lambda month: month - 1)).alias(
        "last"
    )
    runs = recurring.select(
        *charge_key, inline(arrays_zip(run_starts, run_ends))
    ).select(
        *charge_key,
        month_index_to_period(col("first")).alias("first_period"),
        month_index_to_period(col("last")).alias("last_period"),
        (col("last") - col("first") + 1).alias("months"),
    )
    return runs.filter(months >= min_months)


def match_refunds(ledger: DataFrame, max_days: int = 60) -> DataFrame:
    """As-of join each credit to the latest charge of equal magnitude up to ``max_days`` earlier."""
    match_key = ("magnitude", "owner", "bank", "description")

    def prepare_for_join(df: DataFrame, id_col: str) -> DataFrame:
        parsed = with_columns_once(
            df, day=calendar_day(col("date")), magnitude=F.abs("value")
        )
        valid = parsed.filter(col("day").isNotNull())
        return valid.select(*match_key, "day", col("txn_id").alias(id_col))

    credits = prepare_for_join(ledger.filter(is_credit(col("value"))), "txn_id")
    charges = prepare_for_join(ledger.filter(is_charge(col("value"))), "charge_id")
    by_day = SaltedGroups(credits, [*match_key, "day"], ["txn_id"])
    daily = by_day.agg(F.min("charge_id").alias("charge_id"), together_with=charges)
    charge = when(col("charge_id").isNotNull(), struct("day", "charge_id"))
    latest_charge = last(charge, ignorenulls=True).over(
        Window.partitionBy(*match_key).orderBy("day")
    )

    days_between = datediff("day", "latest.day")
    return by_day.join_back(daily.withColumn("latest", latest_charge)).select(
        "txn_id",
        when(days_between <= max_days, col("latest.charge_id")).alias("charge_txn_id"),
        when(days_between <= max_days, days_between).alias("days_between"),
    )
