"""Outbox jobs: enqueue requests once per idempotency key; queue health per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import market
from marketlake.operators import outbox as ops
from marketlake.plans.common import DEFAULT_TENANT_LABEL, tenant_id_for
from marketlake.session import run_dir
from marketlake.sources.feeds import load
from marketlake.sources.feeds_sql import KNOWN_TENANTS_CTE


def outbox_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox built from every enqueue request."""
    checked = ops.check_requests(load(spark, data_dir, "job_requests"), load(spark, data_dir, "tenants"))
    return ops.enqueue_jobs(checked)


def enqueue_jobs(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the outbox table (one job per idempotency key) and return it.

    Refused requests, with their reasons, are written beside it under
    ``refused``.
    """
    base = table_path or run_dir(spark, "outbox")
    checked = ops.check_requests(load(spark, data_dir, "job_requests"), load(spark, data_dir, "tenants")).persist()
    try:
        ops.enqueue_jobs(checked).write.mode("overwrite").parquet(f"{base}/jobs_outbox")
        ops.refused_requests(checked).write.mode("overwrite").parquet(f"{base}/refused")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{base}/jobs_outbox").select(*ops.OUTBOX_COLUMNS)


def job_queue_health(spark: SparkSession, data_dir: str, tenant: str | None = None) -> DataFrame:
    """One tenant's outbox jobs counted by status and priority."""
    tenants = load(spark, data_dir, "tenants")
    if tenant is None:
        tenant = tenant_id_for(tenants, DEFAULT_TENANT_LABEL)
    return ops.job_queue_health(market.tenant_scope(outbox_table(spark, data_dir), tenants, tenant))


# Reference SQL (DuckDB): the outbox as enqueue_jobs builds it (needs ``known``).
OUTBOX_CTE = """
r AS (SELECT request_id, idempotency_key, lower(tenant_id) AS tenant_id, job_type, payload,
             coalesce(status, 'queued') AS status, coalesce(priority, 'medium') AS priority,
             coalesce(retries, 0) AS retries, timezone('UTC', requested_at) AS requested_at FROM job_requests),
ok AS (SELECT * FROM r WHERE (tenant_id IN (SELECT tid FROM known)) IS TRUE AND payload IS NOT NULL
       AND json_valid(payload) AND status IN ('queued', 'running', 'completed', 'failed', 'deadletter')
       AND priority IN ('low', 'medium', 'high', 'urgent')),
outbox AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY request_id) = 1)
"""

JOB_QUEUE_HEALTH_SQL = f"WITH {KNOWN_TENANTS_CTE}, {OUTBOX_CTE}" + """
SELECT status, priority, count(*) AS job_count FROM outbox
WHERE tenant_id = (SELECT lower(id) FROM tenants WHERE tenant_id = 'acme-capital')
GROUP BY status, priority
"""

# The outbox rows themselves; ids and stamps as this library fills them
# (request id, request time).
ENQUEUE_JOBS_SQL = f"WITH {KNOWN_TENANTS_CTE}, {OUTBOX_CTE}" + """
SELECT idempotency_key, request_id AS id, tenant_id, job_type, payload, status, priority, retries,
       requested_at AS created_at, requested_at AS updated_at FROM outbox
"""
