"""Registry of queries and jobs, used by the CLI and other callers to look them up by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from roadflow.jobs import (
    anomaly_model,
    archiving,
    export_training,
    forecasting,
    incremental,
    loading,
    preparation,
    refresh,
    reporting,
    requests,
    site_history,
    volume_model,
)
from roadflow.plans import (
    anomalies,
    archives,
    baselines,
    enrichment,
    features,
    reports,
    timelines,
)
from roadflow.streaming import jobs as streams

MODULES = (
    enrichment,
    reports,
    timelines,
    features,
    baselines,
    anomalies,
    archives,
    loading,
    archiving,
    reporting,
    site_history,
    preparation,
    requests,
    volume_model,
    forecasting,
    anomaly_model,
    export_training,
    incremental,
    refresh,
    streams,
)


def discover_entry_points(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``spark`` and ``data_dir`` first, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
