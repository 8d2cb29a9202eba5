"""Drop-off jobs: the fare topic read with the six-field ride layout.

The drop-off job shares the fare topic with the earnings jobs but parses only
the first six fields, so a line with a broken or missing fare still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import RIDE
from ..functions.timecols import window_end, window_start
from ..operators.windows import tumble
from ..sources.feeds import FARE_FEED
from .common import landed

WINDOW_MS = 10_000


def dropoff_rides(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct records of the fare topic whose first six fields are a valid ride."""
    return landed(spark, data_dir, FARE_FEED, RIDE, columns)


def dropoffs_per_location_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per drop-off location per 10-second arrival-time window."""
    return tumble(dropoff_rides(spark, data_dir, ["arrival_ts", "dropoff"]), "arrival_ms", WINDOW_MS, ["dropoff"])


def dropoffs_per_location_dropoff_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per drop-off location per 10-second drop-off-time window, however late they arrived."""
    return tumble(dropoff_rides(spark, data_dir, ["dropoff_ms", "dropoff"]), "dropoff_ms", WINDOW_MS, ["dropoff"])


def location_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups minus drop-offs per location per 10-second window, each by its own event time.

    Each ride becomes two rows (its pickup and its drop-off) in the same scan,
    and one aggregate counts both sides.
    """
    rides = dropoff_rides(spark, data_dir, ["pickup_ms", "pickup", "dropoff_ms", "dropoff"])
    sides = F.array(
        F.struct(window_start("pickup_ms", WINDOW_MS).alias("window_start"), F.col("pickup").alias("location"),
                 F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(window_start("dropoff_ms", WINDOW_MS).alias("window_start"), F.col("dropoff").alias("location"),
                 F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    flows = rides.select(F.inline(sides))
    out = flows.groupBy("window_start", "location").agg(
        F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs")
    )
    return out.select(
        "window_start",
        window_end("window_start", WINDOW_MS).alias("window_end"),
        "location",
        "pickups",
        "dropoffs",
        (F.col("pickups") - F.col("dropoffs")).alias("net"),
    )
