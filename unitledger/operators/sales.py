"""Sold units across the two overlapping sales feeds.

A unit can be reported by both feeds, twice by one feed, or in different weeks.
Every measure keeps one surviving row per key, chosen by a total order:
feed ('sales' before 'actual_sales'), then sale date, invoice, SKU, ... as text,
NULLs last. The survivor is picked with ``min_by`` in a hash aggregate, which
combines map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..functions.text import code_key, strip_ws
from ..functions.weeks import week_label
from .catalog import map_codes

SALE_COLUMNS = ["serial", "feed", "sku", "invoice_no", "customer", "cust_no", "cargo_release", "week_no", "sale_date"]
FULL_ORDER = ["sale_date", "invoice_no", "sku", "customer", "cust_no", "cargo_release", "week_no"]
SHORT_ORDER = ["sale_date", "invoice_no", "sku"]
FEEDS = ("sales", "actual_sales")


def feed_rank() -> Column:
    return F.when(F.col("feed") == "sales", 0).when(F.col("feed") == "actual_sales", 1).otherwise(2)


def nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull(), F.col(c))


def survivor_order(columns=SHORT_ORDER) -> Column:
    """Compares sales rows; its fields ``feed`` and ``columns`` hold their values."""
    return F.struct(feed_rank().alias("rank"), *[part for c in ("feed", *columns) for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def survivors(df: DataFrame, keys: list[str], columns: list[str], order=SHORT_ORDER) -> DataFrame:
    """One row per key: the first row by the feed/date/invoice order."""
    values = [c for c in dict.fromkeys(columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), survivor_order(order)).alias("_s"))
    return picked.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


def is_sale() -> Column:
    """A row counts as a sale when its SKU is present and not the 'N/A' sentinel."""
    return F.col("sku").isNotNull() & (F.col("sku") != "N/A")


def sold_units(unit_sales: DataFrame) -> DataFrame:
    """One surviving sale per serial over both feeds and all time (NULL serials form one serial)."""
    sales = unit_sales.where(is_sale())
    return survivors(sales, ["serial"], SALE_COLUMNS, FULL_ORDER).select(*SALE_COLUMNS)


def sold_serials(unit_sales: DataFrame) -> DataFrame:
    """Distinct sold serials, flagged for joins."""
    return unit_sales.where(is_sale()).select("serial").distinct().withColumn("is_sold", F.lit(True))


def dedupe_sales(unit_sales: DataFrame) -> DataFrame:
    """One row per (serial, week_no) across both feeds."""
    cols = ["serial", "week_no", "feed", "sku", "invoice_no", "customer", "sale_date"]
    return survivors(unit_sales, ["serial", "week_no"], cols).select(*cols)


def sale_day(c="sale_date") -> Column:
    """The day of a sales row, NULL unless it is a real date written YYYY-MM-DD."""
    return iso_date(strip_ws(c))


def sales_repair(unit_sales: DataFrame, cmap: DataFrame) -> DataFrame:
    """One row per sold unit with a usable sale day, and whether the two feeds disagree about it.

    The surviving row's day counts; if it is unreadable, the earliest day of the unit's
    other rows stands in. One pass over the sales: what a unit's rows say is small even if
    they are repeated often, since only distinct weeks and models are kept.
    """
    rows = map_codes(unit_sales.where(is_sale() & F.col("serial").isNotNull()), "sku", cmap)
    said = F.coalesce("model", code_key("sku"), F.lit(""))

    def of_feed(feed: str, value: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("feed") == feed, value)))

    units = rows.groupBy("serial").agg(
        F.min_by(F.struct(sale_day().alias("day"), "week_no", "model"), survivor_order(FULL_ORDER)).alias("own"),
        F.min(sale_day()).alias("first_day"),
        *[of_feed(feed, value).alias(f"{feed}_{name}") for feed in FEEDS for name, value in (("weeks", F.col("week_no")), ("models", said))],
    )

    def differ(name: str) -> Column:
        a, b = (F.col(f"{feed}_{name}") for feed in FEEDS)
        return (F.size(a) > 0) & (F.size(b) > 0) & (a != b)

    day = F.coalesce("own.day", "first_day")
    return units.select(
        "serial", F.col("own.model").alias("model"), day.alias("sale_day"),
        F.when(F.col("own.day").isNotNull(), "OWN").when(day.isNotNull(), "RECOVERED").otherwise("NONE").alias("day_source"),
        F.when(day.isNotNull(), week_label(day)).otherwise(F.col("own.week_no")).alias("week_no"),
        differ("weeks").alias("week_differs"), differ("models").alias("model_differs"),
    )


def all_sales(sales: DataFrame, actual_sales: DataFrame) -> DataFrame:
    """UNION ALL of two separately loaded feeds, tagged by feed."""
    return sales.withColumn("feed", F.lit("sales")).unionByName(
        actual_sales.withColumn("feed", F.lit("actual_sales")), allowMissingColumns=True
    )
