"""Registry of the queries and streaming jobs that the CLI can run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from firstlight.streaming import behavior, dashboards, dedup, expiry, health

# Each constructor takes a SparkSession, an output directory and a progress directory.
STREAMING_JOBS = {
    "dedup": dedup.StateDedup,
    "timely-dedup": dedup.TimelyDedup,
    "expiring-dedup": expiry.ExpiringDedup,
    "event-days": dedup.EventDayStore,
    "metrics": health.SlotMetrics,
    "hourly": dashboards.HourlyDashboard,
    "windows": dashboards.ActiveWindows,
    "estimates": dashboards.ChannelEstimates,
    "sessions": behavior.Sessions,
    "followups": behavior.StartupFollowups,
}

PACKAGES = (
    "logs",
    "topics",
    "dau",
    "documents",
    "reports",
    "streaming",
    "search",
    "engagement",
    "traffic",
    "sketches",
    "identity",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (import_module(f"firstlight.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
