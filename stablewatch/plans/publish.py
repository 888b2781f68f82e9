"""Publishing classified transfers and daily flows as date-partitioned,
clustered tables.

Only the dates present in the input are replaced, so a rerun, a reload of
the same files or a republished day leaves exactly one copy of each row.
Readers must name a date range (``read_published`` refuses otherwise), so
every read prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.operators.lookup import materialize
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks

TRANSFER_CLUSTER = ["token", "from_addr", "to_addr"]
FLOW_CLUSTER = ["token", "category", "direction"]


def publish_classified(classified: DataFrame, path: str) -> None:
    sinks.publish(classified, path, "date", TRANSFER_CLUSTER, date_from="ts")


def publish_flows(flows: DataFrame, path: str) -> None:
    sinks.publish(flows, path, "date", FLOW_CLUSTER)


def _published(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """What ``path`` holds for the dates of ``df``; ``df`` itself if it is empty."""
    if df.limit(1).count() == 0:
        return df.select(*columns)
    return sinks.read_dates_of(df, path, "date").select(*columns)


def publish_classified_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    classified = materialize(TR.classified_chain(Inputs(spark, base)))
    path = config.table_path(spark, "published/classified_transfers")
    publish_classified(classified, path)
    return _published(classified.withColumn("date", F.to_date("ts")), path, [*TR.CLASSIFIED_COLUMNS, "date"])


def publish_daily_flows_job(spark: SparkSession, base: str) -> DataFrame:
    flows = materialize(TR.daily_flows(TR.classified_chain(Inputs(spark, base))))
    path = config.table_path(spark, "published/daily_flows")
    publish_flows(flows, path)
    return _published(flows, path, TR.FLOW_COLUMNS)
