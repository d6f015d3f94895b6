"""Installment plans and forecasts for credit card purchases paid over several months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
)

from tallyloom.functions.amounts import is_charge
from tallyloom.functions.dates import (
    calendar_day,
    date_to_month_index,
    month_index_to_period,
)
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.fields import CREDIT_CARD, parse_installment

_PLAN_KEY = ("owner", "bank", "date", "description", "value", "installments")


def get_installment_plans(ledger: DataFrame) -> DataFrame:
    """Return each purchase with its ``seen`` and ``missing`` installments and remaining value."""
    number, total = parse_installment(col("installment"))
    charges = ledger.filter((col("doc_type") == CREDIT_CARD) & is_charge(col("value")))
    installments = with_columns_once(charges, number=number, installments=total).filter(
        (col("installments") >= 2) & col("number").between(1, col("installments"))
    )
    # Installment numbers have at most three digits, which bounds the size of the collected set.
    plans = installments.groupBy(*_PLAN_KEY).agg(collect_set("number").alias("numbers"))
    last_seen = array_max("numbers")
    missing = array_except(sequence(lit(1), last_seen), "numbers")
    return plans.select(
        *_PLAN_KEY,
        size("numbers").alias("seen"),
        last_seen.alias("last_seen"),
        array_join(missing.cast("array<string>"), ",").alias("missing"),
        (col("value") * (col("installments") - last_seen)).alias("remaining_value"),
    )


def forecast_remaining_installments(plans: DataFrame) -> DataFrame:
    """Aggregate the installments due after ``last_seen`` by owner, bank and settlement period."""
    open_plans = plans.filter(col("last_seen") < col("installments"))
    with_purchase_month = with_columns_once(
        open_plans, bought=date_to_month_index(calendar_day(col("date")))
    )
    # Pre-aggregate plans with the same month range before exploding to one row per month.
    month_ranges = (
        with_purchase_month.filter(col("bought").isNotNull())
        .groupBy(
            "owner",
            "bank",
            (col("bought") + col("last_seen")).alias("first"),
            (col("bought") + col("installments") - 1).alias("last"),
        )
        .agg(count("*").alias("plans"), F.sum("value").alias("value"))
    )
    return (
        month_ranges.withColumn("month", explode(sequence("first", "last")))
        .groupBy("owner", "bank", "month")
        .agg(
            F.sum("plans").alias("installments_due"), F.sum("value").alias("value_due")
        )
        .withColumn("month", month_index_to_period(col("month")))
        .withColumnRenamed("month", "settlement_period")
    )
