"""Landing delivered feed archives and curating landed snapshots into tables.

Each job writes to the paths it is given; when a caller gives none (as the
query registry does), it writes into a fresh folder under the session's
shared checkpoint directory and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.archives import unpack_archives
from headway.operators import feeds
from headway.plans.feeds import snapshot_of_path, write_feed_table
from headway.schemas import FEED_MEMBERS, FEED_TABLES
from headway.session import fresh_dir
from headway.sinks.parquet import overwrite_partitioned
from headway.sources.tables import feed_archives, landed_feed_files

log = logging.getLogger(__name__)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
    ]
)




def write_curated_snapshot(landed: DataFrame, snapshot_date, out_root: str) -> DataFrame:
    """Check one landed snapshot, then write routes, stops, trips and calendar.

    Nothing is written unless all four files are present with their required
    columns.  Routes, stops and trips replace their tables; the calendar is
    written partitioned by ingestion_date and keeps only this snapshot.
    Returns (table_name, rows, ingestion_date) read back from the tables.
    """
    day = dt.date.fromisoformat(str(snapshot_date))
    feeds.check_snapshot(landed, day)
    spark = landed.sparkSession
    summaries = []
    for member in FEED_MEMBERS:
        name = FEED_TABLES[member]
        path = f"{out_root}/{name}"
        write_feed_table(feeds.curate(landed, member, day), member, path)
        summaries.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows", F.lit(day).alias("ingestion_date"))
        )
    result = summaries[0]
    for more in summaries[1:]:
        result = result.unionByName(more)
    return result


def curate_feed_snapshot(spark: SparkSession, root: str, snapshot_date=None,
                         out_root: str | None = None) -> DataFrame:
    """Curate one landed snapshot (default: the most recent) into the four tables."""
    landed = landed_feed_files(spark, root)
    day = snapshot_date or feeds.latest_snapshot(landed)
    out_root = out_root or fresh_dir(spark, "curated-feed")
    return write_curated_snapshot(landed, day, out_root)


def landed_members(archives: DataFrame) -> DataFrame:
    """Unpacked wanted members as landed rows, plus the error of unreadable archives."""
    members = unpack_archives(archives)
    return members.select(
        "path", snapshot_of_path().alias("ingestion_date"), "file_name", "content", "error"
    )


def land_archives(archives: DataFrame, landing: str) -> DataFrame:
    """Land the wanted members of every readable archive under their snapshot date.

    Landing replaces the files of the same date and name and keeps every
    other date.  Of several archives of one date the latest stored one counts.  Unreadable archives are logged and skipped.  Returns the
    landed rows of the dates written, read back.
    """
    members = landed_members(archives).persist()
    try:
        bad = members.where(F.col("error").isNotNull()).select("path", "error").collect()
        for row in bad:
            log.warning("feed archive %s could not be read: %s", row["path"], row["error"])
        good = members.where(F.col("error").isNull() & F.col("ingestion_date").isNotNull())
        stored = archives.groupBy("path").agg(F.max("modificationtime").alias("stored"))
        latest = F.max_by("content", F.struct("stored", "path")).alias("content")
        landed = good.join(stored, "path").groupBy("ingestion_date", "file_name").agg(latest)
        landed = landed.select("content", "ingestion_date", "file_name")
        overwrite_partitioned(landed, landing, ["ingestion_date", "file_name"], dynamic=True)
        written = good.select("ingestion_date").distinct()
    finally:
        members.unpersist()
    table = landing_table(archives.sparkSession, landing)
    return table.join(written, "ingestion_date", "left_semi")


def landing_table(spark: SparkSession, landing: str) -> DataFrame:
    """The landed feed members: ingestion_date, file_name, content."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landing).select("ingestion_date", "file_name", "content")


def land_feed_archives(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Unpack every delivered archive and land its wanted members by snapshot date."""
    landing = landing or f"{fresh_dir(spark, 'feed-landing')}/landed"
    return land_archives(feed_archives(spark, root), landing)


def latest_complete_archive(archives: DataFrame) -> dt.date | None:
    """Snapshot date of the most recent archive that opens and holds all wanted members."""
    members = landed_members(archives)
    complete = (
        members.groupBy("ingestion_date")
        .agg(
            F.count_distinct("file_name").alias("_members"),
            F.count_if(F.col("error").isNotNull()).alias("_errors"),
        )
        .where((F.col("_members") == len(FEED_MEMBERS)) & (F.col("_errors") == 0))
    )
    return complete.agg(F.max("ingestion_date")).first()[0]


def ingest_feed_archive_daily(spark: SparkSession, root: str, snapshot_date=None,
                              landing: str | None = None, out_root: str | None = None) -> DataFrame:
    """Land one day's archive, then curate that snapshot into the four tables.

    Defaults to the most recent complete delivery.  The run fails before any
    curated write when a wanted member is missing or unreadable, keeping
    what it landed.
    """
    archives = feed_archives(spark, root)
    if snapshot_date is None:
        snapshot_date = latest_complete_archive(archives)
        if snapshot_date is None:
            raise feeds.FeedError("no delivered archive opens with all wanted members")
    day = dt.date.fromisoformat(str(snapshot_date))
    base = fresh_dir(spark, "feed-daily") if landing is None or out_root is None else None
    landing = landing or f"{base}/landed"
    out_root = out_root or f"{base}/curated"
    todays = archives.where(snapshot_of_path() == F.lit(day))
    land_archives(todays, landing)
    unreadable = landed_members(todays).where(F.col("error").isNotNull()).select("path").collect()
    if unreadable:
        raise feeds.FeedError(f"archive {unreadable[0]['path']} for {day} could not be read")
    try:
        landed = landing_table(spark, landing)
        landed.schema  # resolves the listing; fails when nothing was ever landed
    except AnalysisException as err:
        raise feeds.FeedError(f"no feed members landed for {day}") from err
    return write_curated_snapshot(landed, day, out_root)
