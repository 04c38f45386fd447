"""Merge newly exported transactions into the clean table and its reports.

Only what the new rows touch is written: ids that the table lacks are added in new
files, and a bucket is rewritten only where a new row takes the place of an old one or
where it has gathered many small files.  The reports are made from the merged rows and
become current together with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.cleaning import deduplicate
from fraudlens.plans.common import output_home, stored
from fraudlens.plans.ingest import ingest_csv_export
from fraudlens.plans.jobs import write_reports
from fraudlens.schema import KEY, TRANSACTION_COLUMNS
from fraudlens.sources.tables import read_transactions
from fraudlens.sources.versions import (Version, bucket_of, latest_version, publish, read_version, write_rows)

MAX_FOLDERS = 16  # a bucket in more folders is rewritten into one when it is next touched


def _with_ids_of(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Rows whose id is (``left_semi``) or isn't (``left_anti``) among ``others``; null ids are equal."""
    ids = others.select(F.col(KEY).alias("_id"))
    return rows.join(ids, F.col(KEY).eqNullSafe(F.col("_id")), how)


def replace_table(spark: SparkSession, home: str, rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Start the table at ``home`` anew from ``rows``; returns the clean table."""
    before = latest_version(spark, home)
    return _merge(spark, home, rows, Version(before.number if before else 0, buckets))


def merge_transactions(spark: SparkSession, home: str, rows: DataFrame) -> DataFrame:
    """Merge raw transaction rows into the table at ``home`` and return the clean table.

    The result equals deduplicating all rows ever merged at once, so the order of
    merges is open, and merging rows again changes nothing and writes no version.  A
    stopped merge leaves the last version as it was and can be run again.
    """
    return _merge(spark, home, rows, latest_version(spark, home) or Version())


def _merge(spark: SparkSession, home: str, rows: DataFrame, now: Version) -> DataFrame:
    new = stored(deduplicate(rows.select(*TRANSACTION_COLUMNS)).withColumn("bucket", bucket_of(now)), "new-transactions")
    touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}  # at most one row for each bucket
    new = new.drop("bucket")
    if not touched & now.folders.keys():  # no old rows to compare with
        if not touched and now.reports:
            return read_version(spark, home, now)
        return _publish_rows(spark, home, now, new, touched, set())
    old = stored(_with_ids_of(read_version(spark, home, now, touched), new, "left_semi"), "same-ids")
    # Of equal rows the old one stays, as "is_new" is the last column compared.
    both = old.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))
    added = stored(deduplicate(both).where("is_new = 1").drop("is_new").withColumn("bucket", bucket_of(now)), "added")
    gaining = {r["bucket"] for r in added.select("bucket").distinct().collect()}
    added = added.drop("bucket")
    if not gaining and now.reports:
        return read_version(spark, home, now)
    replaced = _with_ids_of(old, added, "left_semi")
    rewritten = {r["bucket"] for r in replaced.select(bucket_of(now).alias("bucket")).distinct().collect()}
    rewritten |= {b for b in gaining if len(now.folders.get(b, [])) >= MAX_FOLDERS}
    kept = _with_ids_of(read_version(spark, home, now, rewritten), replaced, "left_anti")
    return _publish_rows(spark, home, now, added.unionByName(kept), gaining, rewritten)


def _publish_rows(spark: SparkSession, home: str, now: Version, rows: DataFrame, gaining: set[int],
                  rewritten: set[int]) -> DataFrame:
    """Write ``rows`` and the reports of the next version and make it current.  The buckets ``gaining``
    get them beside their old rows, those ``rewritten`` in place of them."""
    run = uuid.uuid4().hex[:12]
    folders = {b: [] if b in rewritten else list(own) for b, own in now.folders.items()}
    if gaining:
        write_rows(rows, home, now, f"data/{run}")
        for bucket in gaining | rewritten:
            folders.setdefault(bucket, []).append(f"data/{run}")
    merged = Version(now.number + 1, now.buckets, f"reports/{run}", folders)
    clean = read_version(spark, home, merged)
    write_reports(clean, f"{home}/{merged.reports}")
    publish(spark, home, merged)
    return clean


def merge_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed as the clean table, with all new CSV exports merged into it."""
    home = output_home(spark, data_dir, "merged_transactions")
    replace_table(spark, home, read_transactions(spark, data_dir))
    return merge_transactions(spark, home, ingest_csv_export(spark, data_dir))
