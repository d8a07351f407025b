"""Accounts and books: customer statements, month-end closes and what they restate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.operators import invoices as INV
from tenantlake.operators import stats
from tenantlake.operators import tables as T
from tenantlake.sources import landing

GROUP = ("org_id", "month", "currency")
CLOSE_SCHEMA = "close_month date, org_id string, month date, currency string, invoices bigint, total_sum double, _load_id string"


def _finite(amount: str) -> F.Column:
    return F.col(amount).isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf"))


def customer_statements(payments: DataFrame, latest: DataFrame) -> DataFrame:
    """Invoices and payments of every account (tenant, customer, currency) by date, with the balance after each.

    ``payments`` holds each payment once, ``latest`` each invoice in its last version.
    Drafts, cancelled invoices and invoices without a customer or a finite total are not
    booked, nor are payments of such invoices. An account may hold any share of all
    rows: its walk is spread over tasks.
    """
    booked = latest.where(_finite("total") & F.col("customer_id").isNotNull() & ~F.coalesce(F.col("status").isin("draft", "cancelled"), F.lit(False)))
    booked = booked.withColumn("currency", INV.normal_currency(F.col("currency")))
    account = ("org_id", "customer_id", "currency")
    invoices = booked.select(*account, F.lit("invoice").alias("kind"), F.col("invoice_id").alias("document_id"), INV.plain_date("invoice_date").alias("booked_on"), F.col("total").alias("amount"))
    paid = payments.join(booked.select(*account, "invoice_id"), ["org_id", "invoice_id"]).select(
        *account, F.lit("payment").alias("kind"), F.col("payment_id").alias("document_id"), INV.plain_date("paid_at").alias("booked_on"),
        F.when(_finite("amount"), F.lit(0.0) - F.col("amount")).otherwise(0.0).alias("amount"),
    )
    walked = stats.ordered_positions(invoices.union(paid), account, ("booked_on", "kind", "document_id"), running="amount")
    return walked.select(
        "org_id", "kind", "document_id", "customer_id", "currency", F.col("_pos").cast("bigint").alias("seq"), "booked_on", "amount", F.round("_running", 2).alias("balance")
    )


def _changes(versions: DataFrame) -> DataFrame:
    """What each month's arrivals add to and take from the totals of each group, per month of arrival.

    An invoice gives at most one state per month, so its walk through the months is short
    however many versions it has. Amounts are added as decimals, so that what is taken
    away again leaves nothing behind; only those from 1e20 on stay doubles.
    """
    fields = ("total", "currency", "invoice_date")
    monthly = INV.latest_of(versions.withColumn("close_month", F.trunc("modification_time", "month")), ("org_id", "invoice_id", "close_month"), fields)
    walk = Window.partitionBy("org_id", "invoice_id").orderBy("close_month")
    newest = F.max(F.struct(*INV.ORDER_KEY, *fields)).over(walk.rowsBetween(Window.unboundedPreceding, 0))
    states = monthly.select("org_id", "invoice_id", "close_month", newest.alias("now")).withColumn("before", F.lag("now").over(walk))
    states = states.where(~F.col("now").eqNullSafe(F.col("before")))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s")))
    moved = states.select("org_id", "close_month", F.inline(signed)).where(F.col("s").isNotNull()).select("org_id", "close_month", "sign", "s.*")
    small = F.abs("total") < 1e20
    return (
        moved.withColumn("month", F.trunc(INV.plain_date("invoice_date"), "month")).where(F.col("month").isNotNull())
        .withColumn("currency", INV.normal_currency(F.col("currency")))
        .groupBy("close_month", *GROUP)
        .agg(
            F.sum("sign").alias("invoices"),
            F.sum(F.when(small, F.col("total").cast("decimal(28,8)") * F.col("sign")).otherwise(0).cast("decimal(28,8)")).alias("exact"),
            F.sum(F.when(_finite("total") & ~small, F.col("total") * F.col("sign")).otherwise(0.0)).alias("large"),
        )
    )


def _closes(versions: DataFrame, months: list[dt.date]) -> DataFrame:
    """The totals of every group at the end of each of ``months``, from the versions that had arrived by then."""
    walk = Window.partitionBy(*GROUP).orderBy("close_month")
    upto = walk.rowsBetween(Window.unboundedPreceding, 0)
    totals = _changes(versions).select(
        *GROUP, F.col("close_month").alias("since"), F.lead("close_month").over(walk).alias("until"), F.sum("invoices").over(upto).alias("invoices"),
        F.round(F.sum("exact").over(upto).cast("double") + F.sum("large").over(upto), 2).alias("total_sum"),
    )
    held = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return totals.where("invoices > 0").select(F.explode(held).alias("close_month"), *GROUP, "invoices", "total_sum")


def close_books(listing: DataFrame, books: str, location: str | None = None, until: dt.date | None = None, folder: str = landing.DEFAULT_FOLDER) -> None:
    """Close every month in which invoice files arrived and that is not closed yet, oldest first.

    ``books`` keeps the totals per tenant, invoice month and currency of each close, and
    one row without a tenant for the close itself. New closes are appended as one load;
    earlier ones are never touched, whatever arrives later. With ``until``, only months
    that ended by that day are closed: set it where files still arrive.
    """
    spark = listing.sparkSession
    T.ensure_table(spark, books, spark.createDataFrame([], CLOSE_SCHEMA).schema, (T.LOAD_ID,), location=location)
    last = spark.table(T.quote(books)).agg(F.max("close_month")).first()[0]
    arrived = landing.eligible_files(listing, folder).select(F.trunc("modification_time", "month").alias("m")).distinct()
    ended = F.lit(True) if until is None else F.add_months("m", 1) <= F.lit(until)
    months = sorted(r.m for r in arrived.where(ended & (F.lit(last is None) | (F.col("m") > F.lit(last)))).collect())
    if months:
        closes = spark.createDataFrame([(m,) for m in months], "close_month date")
        totals = _closes(INV.invoice_versions(listing, folder), months)
        T.append_load(totals.unionByName(closes, allowMissingColumns=True), books, f"{months[0]}-{months[-1]}")


def restatements(books: DataFrame) -> DataFrame:
    """Invoice months before the one being closed whose totals differ from the close before."""
    months = sorted(r.close_month for r in books.where("org_id is null").select("close_month").distinct().collect())
    following = books.sparkSession.createDataFrame(list(zip(months, months[1:])), "close_month date, following date")
    value = lambda when: (F.col("invoices").alias(f"invoices_{when}"), F.col("total_sum").alias(f"total_{when}"))
    totals = books.where("org_id is not null")
    before = totals.join(following, "close_month").select(F.col("following").alias("close_month"), *GROUP, *value("before"))
    after = totals.join(following.select(F.col("following").alias("close_month")), "close_month").select("close_month", *GROUP, *value("after"))
    columns = ("invoices_before", "invoices_after", "total_before", "total_after")
    both = before.unionByName(after, allowMissingColumns=True).where("month < close_month").groupBy("close_month", *GROUP)
    # At most one row of each side falls into a group; a side without one counts as zero.
    compared = both.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in columns])
    return compared.where("invoices_before <> invoices_after or total_before <> total_after")
