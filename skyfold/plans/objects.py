"""Jobs over stored objects: the build-manifest catalog, the certificate
inventory, and the certificates to renew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.paths import decoded_key
from skyfold.operators import certificates, manifests
from skyfold.operators.rules import ip_policy
from skyfold.session import job_dir, ship_package
from skyfold.sources.tables import copies_once, read_table

RENEWALS_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
RENEWAL_NOTICE = dt.timedelta(days=30)


def manifest_catalog_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract repository, tag and the full-suite flag from every stored
    manifest. The extracted table is written, status-500 rows also go to a
    rejects table with their error, and the extracted table is returned read
    back."""
    ship_package(spark)
    objects = manifests.manifest_objects(read_table(spark, tables_dir, "objects"))
    extracted = manifests.extract_manifests(objects)
    root = output_dir or job_dir(spark, "manifest_catalog_job", source=tables_dir)
    extracted.write.mode("overwrite").parquet(f"{root}/extracted")
    back = spark.read.schema(manifests.EXTRACTED).parquet(f"{root}/extracted")
    back.where(F.col("status") == 500).select("key", "error").write.mode("overwrite").parquet(f"{root}/rejects")
    return back


def certificate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, issuer, validity and fingerprint of each stored certificate."""
    ship_package(spark)
    objects = certificates.certificate_objects(read_table(spark, tables_dir, "objects"))
    return certificates.certificate_inventory(objects)


def renewals(inventory: DataFrame, requests: DataFrame, as_of: dt.datetime, notice: dt.timedelta) -> DataFrame:
    """Certificates of ``inventory`` that end before ``as_of + notice``, with their
    allowed downloads: how many, and by how many addresses, since ``as_of -
    notice``, and the last one ever.

    Requests are summed per certificate and address first, so one that most
    clients fetch is not counted in a single task.
    """
    due = (inventory.where((F.col("status") == 200) & (F.col("valid_to") < F.lit(as_of + notice)))
           .select("key", "valid_to", (F.col("valid_to") < F.lit(as_of)).alias("expired")))
    allowed, _ = ip_policy(F.col("source_ip"))
    asked = (copies_once(requests.where((F.col("ts") < F.lit(as_of)) & allowed), "request_id", "ts", "source_ip", "path")
             .select(decoded_key(F.col("path")).alias("key"), "source_ip", "ts"))
    recent = F.count_if(F.col("ts") >= F.lit(as_of - notice))
    clients = asked.join(due.select("key"), "key", "left_semi").groupBy("key", "source_ip").agg(recent.alias("n"), F.max("ts").alias("last"))
    used = clients.groupBy("key").agg(F.sum("n").alias("downloads"), F.count_if(F.col("n") > 0).alias("clients"), F.max("last").alias("last_download"))
    return due.join(used, "key", "left").na.fill(0, ["downloads", "clients"])


def certificate_renewals(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RENEWALS_AS_OF, notice: dt.timedelta = RENEWAL_NOTICE) -> DataFrame:
    """Stored certificates that have expired or soon will, and how much each is
    still downloaded, so that the most used ones are renewed first."""
    return renewals(certificate_inventory(spark, tables_dir), read_table(spark, tables_dir, "requests"), as_of, notice)
