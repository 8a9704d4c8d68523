"""Outbox jobs: enqueue once per idempotency key, queue health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions.jsonfn import json_value_key
from marketlake.functions.scalars import sorted_flags
from marketlake.operators.keyed import latest_by
from marketlake.operators.validate import with_tenant_flag

OUTBOX_COLUMNS = ["idempotency_key", "id", "tenant_id", "job_type", "payload", "status", "priority",
                  "retries", "created_at", "updated_at"]


def check_requests(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Apply the outbox defaults and flag requests that break a rule.

    Defaults: status ``queued``, priority ``medium``, retries 0. Refused:
    unknown or missing tenant, NULL or non-JSON payload, status or priority
    outside their enumerations (case matters). Keys compare exactly.
    """
    df = with_tenant_flag(requests, tenants)
    df = (
        df.withColumn("status", F.coalesce("status", F.lit("queued")))
        .withColumn("priority", F.coalesce("priority", F.lit("medium")))
        .withColumn("retries", F.coalesce(F.col("retries").cast("int"), F.lit(0)))
        .withColumn("_payload_key", json_value_key(F.col("payload")))
    )
    flags = [
        ("tenant_id", ~F.col("_tenant_ok")),
        ("payload", F.col("_payload_key").isNull()),
        ("status", ~F.col("status").isin(*specs.OUTBOX_STATUSES)),
        ("priority", ~F.col("priority").isin(*specs.OUTBOX_PRIORITIES)),
    ]
    return df.withColumn("_broken", sorted_flags(flags)).drop("_tenant_ok", "_payload_key")


def enqueue_jobs(checked: DataFrame) -> DataFrame:
    """One outbox row per idempotency key, from its earliest valid request."""
    valid = checked.where(F.size("_broken") == 0)
    first = latest_by(valid, ["idempotency_key"], order="request_id", first=True)
    return first.select(
        "idempotency_key",
        F.col("request_id").alias("id"),
        "tenant_id", "job_type", "payload", "status", "priority", "retries",
        F.col("requested_at").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
    )


def refused_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("_broken") > 0).select(
        "request_id", "idempotency_key", "tenant_id", F.col("_broken").alias("reasons")
    )


def job_queue_health(outbox: DataFrame) -> DataFrame:
    return outbox.groupBy("status", "priority").agg(F.count(F.lit(1)).alias("job_count"))
