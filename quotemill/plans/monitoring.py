"""Volume metrics and health checks for the lake. A failure in one zone never prevents reporting on the others."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.errors import LakeError
from quotemill.folders import materialize
from quotemill.lake import Lake
from quotemill.operators.documents import flatten
from quotemill.operators.inventory import (
    AMOUNT_TYPE,
    curated_metrics,
    raw_metrics,
    staging_metrics,
)
from quotemill.session import run_concurrently, create_small_frame

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]

_READ_FAILURES = (LakeError, PySparkException, Py4JError, ValueError)


def lake_stats(lake: Lake) -> DataFrame:
    return zone_stats(
        lake.spark,
        lake.raw.listing,
        lake.staging.read,
        lambda: flatten(lake.curated.read()),
    )


def zone_stats(
    spark: SparkSession, read_raw: Reader, read_staging: Reader, read_curated: Reader
) -> DataFrame:
    """Return (zone, metric, detail, amount) rows. An unreadable zone reports an `error` metric with the cause."""

    def compute_zone_metrics(
        zone: str, read: Reader, metrics_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        try:
            metrics = materialize(metrics_fn(read()))
        except _READ_FAILURES as exc:
            log.error("The %s zone can't be read: %s", zone, _summarize_error(exc))
            schema = f"metric STRING, detail STRING, amount {AMOUNT_TYPE}"
            metrics = create_small_frame(
                spark, [("error", _summarize_error(exc), None)], schema
            )
        return metrics.select(lit(zone).alias("zone"), "*")

    zones = (
        ("raw", read_raw, raw_metrics),
        ("staging", read_staging, staging_metrics),
        ("curated", read_curated, curated_metrics),
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(compute_zone_metrics, *zone) for zone in zones)
        ),
    )


def check_health(lake: Lake) -> dict[str, str]:
    """Return `ok`, `empty` or an error message for each zone and the model. `overall` is `degraded` if any zone fails."""

    def probe(is_empty: Callable[[], bool]) -> str:
        try:
            return "empty" if is_empty() else "ok"
        except _READ_FAILURES as exc:
            return f"error: {_summarize_error(exc)}"

    zone_statuses = {
        "raw": probe(lambda: lake.raw.listing().isEmpty()),
        "staging": probe(lambda: lake.staging.read().isEmpty()),
        "curated": probe(lambda: lake.curated.read().isEmpty()),
    }
    overall = "ok" if set(zone_statuses.values()) <= {"ok", "empty"} else "degraded"
    return {
        **zone_statuses,
        "model": probe(lambda: lake.models.is_empty() or not lake.models.current()),
        "overall": overall,
    }


def _summarize_error(exc: Exception) -> str:
    return str(exc).strip().partition("\n")[0]
