"""How received stock sells over time, by the week in which it was received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.weeks import ledger_monday, week_label
from .catalog import map_codes
from .sales import nulls_last, sold_units

UNMAPPED = "(unmapped)"


def sell_through(receipts: DataFrame, unit_sales: DataFrame, cmap: DataFrame) -> DataFrame:
    """Units per receipt week and model: received, sold, unsold, and sold before, within 4 and within 8 weeks.

    A unit counts once, in its earliest receipt week. Both sides are reduced to one row per
    serial first, which leaves them dealt by serial, so that they meet without moving again.
    Weeks are counted between Mondays and so run on over year ends.
    """
    week = ledger_monday("week_no")
    got = receipts.groupBy("serial").agg(
        F.min(F.struct(week.isNull().alias("no_week"), week.alias("monday"), nulls_last("sku").alias("by_sku"))).alias("r")
    ).select("serial", F.col("r.monday").alias("received_on"), F.col("r.by_sku.sku").alias("sku"))
    sold = sold_units(unit_sales).select("serial", ledger_monday("week_no").alias("sold_on"), F.lit(True).alias("is_sold"))
    weeks = F.datediff("sold_on", "received_on") / 7
    counts = {
        "received": F.count(F.lit(1)),
        "sold": F.count("is_sold"),
        "sold_early": F.count_if(weeks < 0),
        "sold_4w": F.count_if(weeks.between(0, 3)),
        "sold_8w": F.count_if(weeks.between(0, 7)),
    }
    per_sku = got.join(sold, "serial", "left").groupBy("received_on", "sku").agg(*[n.alias(name) for name, n in counts.items()])
    label = F.coalesce(week_label("received_on"), F.lit(""))
    mapped = map_codes(per_sku, "sku", cmap).groupBy(
        F.when(F.col("received_on").isNull(), "").otherwise(label).alias("receipt_week"), F.coalesce("model", F.lit(UNMAPPED)).alias("model")
    ).agg(*[F.sum(name).cast("bigint").alias(name) for name in counts])
    return mapped.select("receipt_week", "model", "received", "sold", (F.col("received") - F.col("sold")).alias("unsold"), "sold_early", "sold_4w", "sold_8w")


# Equivalent DuckDB SQL, used by the tests. The ISO week of a label is found by its Thursday.

def _monday_sql(label: str) -> str:
    ok = f"regexp_full_match({label}, 'Y\\d{{4}}W\\d{{1,2}}')"
    year, week = f"CAST(substr({label}, 2, 4) AS INTEGER)", f"CAST(substr({label}, 7) AS INTEGER)"
    monday = f"CAST(date_trunc('week', make_date({year}, 1, 4)) AS DATE) + 7 * ({week} - 1)"
    return f"CASE WHEN {ok} THEN CASE WHEN {week} > 0 AND isoyear({monday}) = {year} AND week({monday}) = {week} THEN {monday} END END"


def _sell_through_sql() -> str:
    from .catalog import CODE_MAP_SELECT, trim_ws_sql
    from .reconcile import SOLD_UNITS_SQL

    return f"""WITH s AS ({SOLD_UNITS_SQL}), c AS ({CODE_MAP_SELECT}),
r AS (SELECT serial, sku, monday FROM (
  SELECT *, row_number() OVER (PARTITION BY serial ORDER BY monday NULLS LAST, sku NULLS LAST) AS rn
  FROM (SELECT serial, sku, {_monday_sql('week_no')} AS monday FROM receipts)) WHERE rn = 1),
u AS (
  SELECT r.monday, c.model, s.serial IS NOT NULL AS is_sold, ({_monday_sql('s.week_no')} - r.monday) // 7 AS weeks
  FROM r LEFT JOIN s ON s.serial = r.serial LEFT JOIN c ON c.code = upper({trim_ws_sql('r.sku')}))
SELECT coalesce(strftime(monday, 'Y%GW%V'), '') AS receipt_week, coalesce(model, '{UNMAPPED}') AS model, count(*) AS received,
  count(*) FILTER (is_sold) AS sold, count(*) FILTER (NOT is_sold) AS unsold, count(*) FILTER (weeks < 0) AS sold_early,
  count(*) FILTER (weeks BETWEEN 0 AND 3) AS sold_4w, count(*) FILTER (weeks BETWEEN 0 AND 7) AS sold_8w
FROM u GROUP BY ALL"""


SELL_THROUGH_SQL = _sell_through_sql()
