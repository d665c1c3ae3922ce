"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.audits import queries as audits
from meterline.plans.billing import queries as billing
from meterline.plans.fields import queries as fields
from meterline.plans.ingest import queries as ingest
from meterline.plans.ingest import stages
from meterline.plans.learning import queries as learning
from meterline.plans.maintenance import queries as maintenance
from meterline.plans.monitoring import queries as monitoring
from meterline.plans.network import queries as network
from meterline.plans.outbound import queries as outbound

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect public functions defined in the modules that take ``(spark, data_dir, ...)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


# Reports only read the data directory; jobs also load or stream it into a scratch workspace.
REPORTS = discover_queries(fields, audits, billing, network, learning)
JOBS = discover_queries(ingest, stages, maintenance, monitoring, outbound)
QUERIES = JOBS | REPORTS
