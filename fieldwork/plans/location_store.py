"""A lasting table of location pings, divided by day, that grows with each delivery of files.

A delivery may repeat earlier files, overlap them or bring rows of past days. Only
rows that the store does not hold yet are added, as new files in the folders of
their days; no file that is there is ever touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.plans.geofence import PING_COLUMNS, PING_SCHEMA
from fieldwork.session import checkpoint_root
from fieldwork.sources.files import read_gzip_csv_folder

STORE_SCHEMA = f"{PING_SCHEMA}, day date"
ROWS_PER_TASK = 500_000  # about; a task sorts its rows by day before it writes them


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All pings in the store with their ``day``; no rows before the first delivery."""
    if not _exists(spark, store_dir):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store_dir)


def add_delivery(pings: DataFrame, store_dir: str) -> int:
    """Add the distinct rows of ``pings`` that the store lacks, and return their number.

    Rows are compared in all columns, nulls being equal, with the stored rows of
    the same days only. A delivery that broke off can be given again: what it
    already added counts as stored. Deliveries must not run at the same time.
    """
    spark = pings.sparkSession
    checkpoint_root(spark)
    arrived = pings.select(*PING_COLUMNS, F.to_date("event_time").alias("day"))
    days = [row[0] for row in arrived.select("day").distinct().collect()]  # calendar days
    stored = read_store(spark, store_dir).filter(F.col("day").isin([day for day in days if day]) | F.col("day").isNull())
    new = (arrived.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
           .groupBy("day", *PING_COLUMNS).agg(F.max("_stored").alias("_stored"))
           .filter(~F.col("_stored")).drop("_stored").checkpoint())
    added = new.count()
    if added:
        # Tasks take equal shares in the order of days, so that a delivery adds few files to each day.
        shares = new.repartitionByRange(added // ROWS_PER_TASK + 1, "day", F.xxhash64(*PING_COLUMNS))
        shares.write.partitionBy("day").mode("append").parquet(store_dir)
    return added


def store_delivery(spark: SparkSession, folder: str, store_dir: str, pattern: str = "*.csv.gz") -> int:
    """Read the gzipped location files of a folder, which have no header, and add them to the store."""
    return add_delivery(read_gzip_csv_folder(spark, folder, PING_SCHEMA, pattern), store_dir)


def daily_report(store: DataFrame) -> DataFrame:
    """Per day of the store: pings, distinct devices, and pings that arrived on a later date."""
    late = F.to_date("received_at") > F.col("day")
    per_device = store.groupBy("day", "device_id").agg(F.count("*").alias("pings"), F.count_if(late).alias("late"))
    return per_device.groupBy("day").agg(F.sum("pings").alias("pings"), F.count("*").alias("devices"),
                                         F.sum("late").alias("late_pings"))


# Reference SQL (DuckDB): the report once all files have arrived.
DAILY_STORE_SQL = """
SELECT CAST(event_time AS DATE) AS day, count(*) AS pings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(event_time AS DATE)) AS late_pings
FROM (SELECT DISTINCT * FROM location_pings) GROUP BY day
"""
