"""Catalogue lookups: product codes to models, model types and families.

The catalogue is small and of fixed size, so the lookups derived from it are
joined without a shuffle of the fact side: Spark broadcasts them from their
measured size (``autoBroadcastJoinThreshold``, and at run time AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_key

FAMILY_CODE = r"^GRP-(.+)$"


def catalogue_codes(models: DataFrame) -> DataFrame:
    """(code, model, row_no): both codes of every catalogue row as join keys."""
    codes = F.array_distinct(F.array_compact(F.array(code_key("vendor_sku"), code_key("erp_sku"))))
    return models.select(F.explode(codes).alias("code"), "model", "row_no")


def code_map(models: DataFrame) -> DataFrame:
    """(code, model): every vendor or accounting code to the model of its highest catalogue row."""
    return catalogue_codes(models).groupBy("code").agg(F.max_by("model", "row_no").alias("model"))


def model_types(models: DataFrame) -> DataFrame:
    """(model, model_type): type of the model's highest row whose type is not NULL."""
    return (
        models.where(F.col("type").isNotNull())
        .groupBy("model")
        .agg(F.max_by("type", "row_no").alias("model_type"))
    )


def model_lookup(models: DataFrame) -> DataFrame:
    """(code, model, model_type) for every distinct non-blank catalogue code."""
    return code_map(models).join(model_types(models), "model", "left").select("code", "model", "model_type")


def model_spine(models: DataFrame) -> DataFrame:
    """Distinct catalogue models: the grain of every per-model report."""
    return models.select("model").distinct()


def map_codes(df: DataFrame, code_col: str, cmap: DataFrame, out: str = "model") -> DataFrame:
    """Attach the model of a raw code column; unmapped codes get NULL."""
    m = cmap.select(F.col("code").alias("_code"), F.col("model").alias(out))
    return df.withColumn("_code", code_key(code_col)).join(m, "_code", "left").drop("_code")


def _prefixes(col: str):
    """All leading substrings of an upper-cased text, for prefix equi-joins."""
    up = F.upper(F.col(col))
    return F.transform(F.sequence(F.lit(1), F.length(up)), lambda n: F.substring(up, 1, n))


def family_siblings(models: DataFrame) -> DataFrame:
    """(sku, sibling_sku): SKUs whose model starts with this SKU's leading [A-Z0-9]+ token.

    "Starts with" is turned into an equi-join on every leading substring of the
    sibling's model, so no nested-loop join is needed.
    """
    rows = models.select(code_key("vendor_sku").alias("sku"), F.upper("model").alias("umodel")).where(
        F.col("sku").isNotNull() & F.col("umodel").isNotNull()
    )
    tokens = rows.select("sku", F.regexp_extract("umodel", r"^([A-Z0-9]+)", 1).alias("token")).where(
        F.col("token") != ""
    )
    prefixes = rows.select(F.col("sku").alias("sibling_sku"), F.explode(_prefixes("umodel")).alias("token"))
    return tokens.join(prefixes, "token").select("sku", "sibling_sku").distinct()


def family_members(promotions: DataFrame, models: DataFrame) -> DataFrame:
    """(family_code, member_sku, member_rank) for every 'GRP-<prefix>[/<prefix>...]' code used in promotions."""
    fams = (
        promotions.select(code_key("vendor_sku").alias("family_code"))
        .where(F.col("family_code").rlike(FAMILY_CODE))
        .distinct()
    )
    wanted = fams.select(
        "family_code",
        F.explode(F.split(F.regexp_extract("family_code", FAMILY_CODE, 1), "/")).alias("prefix"),
    ).where(F.col("prefix") != "")
    members = models.select(
        code_key("vendor_sku").alias("member_sku"),
        code_key("erp_sku").alias("erp"),
        "row_no",
        F.upper("model").alias("umodel"),
    ).where(
        F.col("member_sku").isNotNull()
        & F.col("umodel").isNotNull()
        & ~F.coalesce(F.col("member_sku") == F.col("erp"), F.lit(False))
    )
    prefixes = members.select("member_sku", "row_no", F.explode(_prefixes("umodel")).alias("prefix"))
    hits = wanted.join(prefixes, "prefix").groupBy("family_code", "member_sku").agg(F.min("row_no").alias("first_row"))
    from pyspark.sql import Window

    w = Window.partitionBy("family_code").orderBy("first_row", "member_sku")
    return hits.select("family_code", "member_sku", F.row_number().over(w).cast("int").alias("member_rank"))


# Equivalent DuckDB SQL; trim_ws_sql trims all white space like ``strip_ws``.

def trim_ws_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


CODE_MAP_CTE = f"""codes AS (
  SELECT upper({trim_ws_sql('vendor_sku')}) AS code, model, row_no FROM model_codes
  UNION ALL
  SELECT upper({trim_ws_sql('erp_sku')}) AS code, model, row_no FROM model_codes),
cmap AS (SELECT code, arg_max(model, row_no) AS model FROM codes WHERE code IS NOT NULL AND code <> '' GROUP BY code)"""

CODE_MAP_SELECT = f"""WITH {CODE_MAP_CTE} SELECT code, model FROM cmap"""

MODEL_LOOKUP_SQL = f"""WITH {CODE_MAP_CTE},
types AS (SELECT model, arg_max(type, row_no) AS model_type FROM model_codes WHERE type IS NOT NULL GROUP BY model)
SELECT c.code, c.model, t.model_type FROM cmap c LEFT JOIN types t USING (model)"""

FAMILY_SIBLINGS_SQL = f"""WITH rows_ AS (
  SELECT upper({trim_ws_sql('vendor_sku')}) AS sku, upper(model) AS um FROM model_codes
  WHERE model IS NOT NULL AND vendor_sku IS NOT NULL AND {trim_ws_sql('vendor_sku')} <> ''),
tok AS (SELECT sku, regexp_extract(um, '^([A-Z0-9]+)', 1) AS token FROM rows_)
SELECT DISTINCT t.sku, r.sku AS sibling_sku FROM tok t JOIN rows_ r ON starts_with(r.um, t.token)
WHERE t.token <> ''"""


# Per-model results have at most one row per catalogue model, so they may be
# broadcast when the catalogue is small; beyond this size they are shuffled.
MAX_BROADCAST_CATALOGUE_ROWS = 200_000


def catalogue_is_small(models: DataFrame, limit: int = MAX_BROADCAST_CATALOGUE_ROWS) -> bool:
    """Size check behind every broadcast of catalogue-bounded data (one small count)."""
    return models.limit(limit + 1).count() <= limit


def bounded(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast a catalogue-bounded frame when the catalogue passed the size check."""
    return F.broadcast(df) if small else df
