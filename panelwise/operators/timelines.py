"""Patient order timelines: sessionization and early repeat detection.

Orders can be heavily skewed toward one MRN, such as the placeholder for unregistered patients, so these
jobs never sort or collect a patient's raw orders. Orders are first pre-aggregated by time bucket, which
spreads a hot key across buckets and leaves at most one row per key and bucket for downstream windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lag,
    posexplode_outer,
    when,
)

from panelwise.functions.clock import interval, time_bucket
from panelwise.functions.sets import explode_items, collect_sorted_set
from panelwise.operators.baskets import order_baskets
from panelwise.runtime.joins import lookup_join
from panelwise.runtime.parallel import estimate_partition_count
from panelwise.runtime.scratch import materialize


def order_sessions(
    baskets: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each patient's baskets using an inactivity ``gap``, with no limit on session length.

    The bucket width equals the gap, so a patient's baskets in one bucket always share a session. Session IDs are
    computed from bucket timestamps only. Items are joined back per bucket and deduplicated before the shuffle.
    """
    buckets = materialize(
        baskets.select("*", posexplode_outer("items").alias("position", "item"))
        .groupBy(time_bucket("ordered_datetime", gap).alias("slot"), "patient_mrn")
        .agg(
            F.min("ordered_datetime").alias("first"),
            F.max("ordered_datetime").alias("last"),
            count_if(col("position") == 0).alias("n_orders"),
            collect_set("item").alias("items"),
        )
    )
    patient_window = Window.partitionBy("patient_mrn").orderBy("slot")
    is_new_session = col("first") > lag("last").over(patient_window) + interval(gap)
    session_id = count_if("after_pause").over(patient_window).alias("session")
    bucket_sessions = buckets.withColumn("after_pause", is_new_session).select(
        "slot", "patient_mrn", session_id
    )
    return (
        buckets.join(bucket_sessions, ["slot", "patient_mrn"])
        .select("*", posexplode_outer("items").alias("position", "item"))
        .groupBy("patient_mrn", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum(when(col("position") == 0, col("n_orders"))).alias("n_orders"),
            collect_sorted_set("item").alias("items"),
        )
        .drop("session")
    )


def repeat_testing(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count requests, repeats, early repeats and patients with an early repeat for each test code.

    A repeat is early if it comes sooner than the catalog's minimum interval. Intervals are whole hours, so for any
    positive interval every request after the first in a one-hour bucket is early. Only the first needs to be
    compared with the previous bucket. Early counts are null for tests with no minimum interval.

    There are nearly as many buckets as results, so the aggregation and sort partitions are sized by result count.
    """
    n_partitions = estimate_partition_count(results.sparkSession, results.count())
    key_cols = ["patient_mrn", "test_code_ordered"]
    limits = catalog.select(
        col("test_code").alias("test_code_ordered"),
        col("min_repeat_hours").alias("limit"),
    )
    buckets = (
        order_baskets(results, col("test_code_ordered"))
        .withColumn("slot", time_bucket("ordered_datetime", timedelta(hours=1)))
        .repartition(n_partitions, "patient_mrn", "slot")
        .withColumn("test_code_ordered", explode_items("items"))
        .groupBy(*key_cols, "slot")
        .agg(
            F.min("ordered_datetime").alias("first"),
            F.max("ordered_datetime").alias("last"),
            count("*").alias("n"),
        )
    )
    previous_order_time = lag("last").over(
        Window.partitionBy(*key_cols).orderBy("first")
    )
    elapsed_hours = (col("first") - col("previous")).cast("interval hour").cast("long")
    first_is_early = when(elapsed_hours < col("limit"), 1).otherwise(0)
    n_early = when(col("limit") > 0, col("n") - 1 + first_is_early).when(
        col("limit") <= 0, 0
    )
    return (
        lookup_join(buckets, limits, ["test_code_ordered"], "left")
        .repartition(n_partitions, *key_cols)
        .withColumn("previous", previous_order_time)
        .groupBy(*key_cols)
        .agg(F.sum("n").alias("n"), F.sum(n_early).alias("n_early"))
        .groupBy("test_code_ordered")
        .agg(
            F.sum("n").alias("n_requests"),
            F.sum(col("n") - 1).alias("n_repeats"),
            F.sum("n_early").alias("n_early"),
            F.sum((col("n_early") > 0).cast("long")).alias("n_patients_early"),
        )
    )
