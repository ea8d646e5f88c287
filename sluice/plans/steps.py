"""Entry point that runs every configured ingestion step (table ``ingest_steps``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import ingest as I
from sluice.operators import steps as S
from sluice.plans.tables import read_table
from sluice.sources import collections as C
from sluice.sources import jdbc as J

DEFAULT_STEP_TIMEOUT_MINUTES = 30


def _namespace(target: str) -> str:
    """Warehouse namespace of a step target ('project:database' keeps the database)."""
    return sanitize(target.split(":")[-1])


def sanitize(name: str) -> str:
    return "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) else "_" for ch in name)


def default_runners(spark: SparkSession):
    """Runners per source type, connecting to each step's live source."""

    def jdbc(step: dict) -> DataFrame:
        opts = {"user": step.get("user_name") or "", "password": step.get("password") or ""}
        schema = "public" if step["url"].startswith("jdbc:postgresql:") else None
        tables = J.choose(J.discover(spark, step["url"], schema, opts), step.get("source_database"), step.get("tables"))
        return I.ingest_database(spark, step["url"], _namespace(step["target"]), tables, threads=step["threads"],
                                 timeout_seconds=60.0 * step["timeout"], options=opts)

    def gs(step: dict) -> DataFrame:
        return I.ingest_landing_zone(spark, step["url"], _namespace(step["target"]), threads=step["threads"],
                                     timeout_seconds=60.0 * step["timeout"], tables=step.get("tables"))

    def mongodb(step: dict) -> DataFrame:
        if step["url"].startswith("mongodb"):
            return I.ingest_custom_source(
                spark, lambda: C.named_collections(step), lambda name: C.read_live_collection(spark, step, name),
                _namespace(step["target"]), threads=step["threads"], timeout_seconds=60.0 * step["timeout"])
        return C.ingest_collections(spark, step["url"], _namespace(step["target"]), threads=step["threads"],
                                    collections=step.get("tables"), timeout_seconds=60.0 * step["timeout"])

    return {"jdbc": jdbc, "gs": gs, "mongodb": mongodb}


def run_ingest_steps(spark: SparkSession, folder: str) -> DataFrame:
    steps = S.validate_steps(read_table(spark, folder, "ingest_steps"))
    return I.run_steps(spark, steps, default_runners(spark))
