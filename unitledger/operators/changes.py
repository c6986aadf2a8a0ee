"""Keyed changes to a ledger table with an audit log.

A change set is a DataFrame of ``action`` ('INSERT', 'UPDATE', 'DELETE',
'MERGE') plus the table's key and value columns. The next state is computed
with an outer join on the key, and every applied change set logs the rows
it affected, a status and an error text. Updates and deletions only look up the
changes, so Spark can broadcast a small change set and leave the table where it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIONS = ("INSERT", "UPDATE", "DELETE", "MERGE")


def apply_change(table: DataFrame, changes: DataFrame, keys: list[str], log_id: str, at: dt.datetime,
                 description: str) -> tuple[DataFrame, DataFrame]:
    """(next table state, one-row change log).

    INSERT adds rows whose key is absent; UPDATE replaces rows whose key exists;
    DELETE removes rows by key; MERGE inserts or updates. Rows that no change names
    stay as they are. A change set that mixes actions, names a key twice or names
    unknown columns is rejected with status ERROR and leaves the table unchanged.
    """
    spark = table.sparkSession
    cols = [c for c in table.columns]
    unknown = [c for c in changes.columns if c not in cols and c != "action"]
    missing_keys = [k for k in keys if k not in changes.columns]
    error, actions = None, []
    if unknown or missing_keys:
        error = f"unknown columns {unknown}" if unknown else f"missing key columns {missing_keys}"
    else:
        actions, n, n_keys = changes.agg(F.collect_set(F.upper("action")), F.count("*"), F.count_distinct(F.struct(*keys))).first()
        if len(actions) > 1 or not set(actions) <= set(ACTIONS):
            error = f"one action of {', '.join(ACTIONS)} is wanted, found {sorted(actions)}"
        elif n > n_keys:
            error = f"{n - n_keys} changes repeat a key"
    if error:
        log = spark.createDataFrame(
            [(log_id, at, description, 0, "ERROR", error)],
            "log_id string, logged_at timestamp, description string, affected_rows long, status string, error string",
        )
        return table, log
    ch = changes.select("action", *keys, *[F.col(c).alias(f"_n_{c}") for c in changes.columns if c not in keys and c != "action"])
    ch = ch.withColumn("_hit", F.lit(True))
    t = table.withColumn("_old", F.lit(True))
    j = t.join(ch, keys, "left" if set(actions) <= {"UPDATE", "DELETE"} else "full")
    act = F.coalesce(F.upper("action"), F.lit(""))
    exists = F.coalesce(F.col("_old"), F.lit(False))
    delete = exists & (act == "DELETE")
    insert = ~exists & act.isin("INSERT", "MERGE")
    update = exists & act.isin("UPDATE", "MERGE")
    keep = (exists & ~delete) | insert
    values = []
    for c in cols:
        if c in keys:
            values.append(F.col(c))
        elif f"_n_{c}" in ch.columns:
            values.append(F.when(insert | update, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            values.append(F.col(c))
    j = j.withColumn("_affected", delete | insert | update).withColumn("_keep", keep)
    state = j.where("_keep").select(*values)
    log = j.agg(F.count_if("_affected").alias("affected_rows")).select(
        F.lit(log_id).alias("log_id"), F.lit(at).cast("timestamp").alias("logged_at"), F.lit(description).alias("description"),
        "affected_rows", F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("error"),
    )
    return state, log
