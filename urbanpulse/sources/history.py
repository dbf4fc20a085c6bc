"""The history of a table that is delivered as a whole again and again.

Every delivery has a folder named by its date, with the versions that it leaves open or ends. Those
that ended earlier stay in the folders of their own deliveries and are never written again. A
delivery counts once its release is published; applying it again, also with corrected rows,
replaces it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.sources.fs import list_files
from urbanpulse.sources.releases import NothingReleased, current_release, publish, start_release


class OutdatedDelivery(ValueError):
    """A later delivery has been applied already."""


def _deliveries(spark: SparkSession, folder: str) -> dict[datetime.date, str]:
    """The folder of versions of each published delivery, in order of dates."""
    found = {}
    for path in list_files(spark, folder, include_folders=True):
        try:
            found[datetime.date.fromisoformat(path.rsplit("/", 1)[-1])] = (
                f"{current_release(spark, path)}/versions")
        except NothingReleased:
            continue  # the delivery was never finished
    return dict(sorted(found.items()))


def next_versions(open_versions: DataFrame | None, delivery: DataFrame,
                  date: datetime.date) -> DataFrame:
    """The open versions and the rows of a delivery as versions with valid_from and valid_to.

    A version is a row with exactly these values (NULL equals NULL, NaN equals NaN); it goes on while
    deliveries hold such a row. Equal rows of a delivery are one version. Grouping by all columns
    needs no key and one shuffle.
    """
    columns = delivery.columns
    rows = delivery.select(*columns, F.lit(None).cast("date").alias("valid_from"),
                           F.lit(True).alias("delivered"))
    if open_versions is not None:
        rows = rows.unionByName(open_versions.select(*columns, "valid_from",
                                                     F.lit(False).alias("delivered")))
    return rows.groupBy(*columns).agg(
        F.coalesce(F.min("valid_from"), F.lit(date)).alias("valid_from"),
        F.when(~F.bool_or("delivered"), F.lit(date)).alias("valid_to"))


def apply_delivery(spark: SparkSession, folder: str, delivery: DataFrame,
                   date: datetime.date) -> None:
    """Adds a full delivery to the history in ``folder``; dates must not go back."""
    known = _deliveries(spark, folder)
    if any(x > date for x in known):
        raise OutdatedDelivery(f"{date} comes before {max(known)}")
    earlier = [path for x, path in known.items() if x < date]
    open_versions = (spark.read.parquet(earlier[-1]).where("valid_to IS NULL") if earlier else None)
    release = start_release(spark, f"{folder.rstrip('/')}/{date.isoformat()}")
    # Ended versions lie together, so that reading them skips the open ones.
    (next_versions(open_versions, delivery, date).sortWithinPartitions("valid_to")
     .write.parquet(f"{release}/versions"))
    publish(spark, release)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every row, with valid_from and valid_to (NULL while it is valid)."""
    paths = list(_deliveries(spark, folder).values())
    if not paths:
        raise NothingReleased(folder)
    ended = spark.read.parquet(*paths).where("valid_to IS NOT NULL")
    return spark.read.parquet(paths[-1]).where("valid_to IS NULL").unionByName(ended)
