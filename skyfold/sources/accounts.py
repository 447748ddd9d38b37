"""The organization's account directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIXED = "prefixed"  # unknown ids read 'Account {id}' (organization reports)
BARE = "bare"          # unknown ids read as the bare id (cross-account reports)


def fallback_name(name, account_id, fallback: str = PREFIXED):
    if fallback == PREFIXED:
        return F.coalesce(name, F.concat(F.lit("Account "), account_id))
    return F.coalesce(name, account_id)


def account_directory(accounts: DataFrame, fallback: str = PREFIXED) -> DataFrame:
    """One row per account id with its listed name kept exactly as given
    (spaces, case and accents included); a null name gets the fallback.
    Listing pages overlap, and rows repeating an id are identical copies."""
    listed = accounts.select("account_id", "account_name", "status").dropDuplicates(["account_id"])
    return listed.withColumn("account_name", fallback_name(F.col("account_name"), F.col("account_id"), fallback))


def attach_account_names(costs: DataFrame, accounts: DataFrame, fallback: str = PREFIXED) -> DataFrame:
    """Left lookup of account names by id. Ids absent from the directory, or
    listed without a name, get the fallback name. The directory side is small
    and Spark broadcasts it when its size allows."""
    names = accounts.select("account_id", F.col("account_name").alias("_listed")).dropDuplicates(["account_id"])
    return (costs.join(names, "account_id", "left")
                 .withColumn("account_name", fallback_name(F.col("_listed"), F.col("account_id"), fallback))
                 .drop("_listed"))
