"""The registry of job modules, and job discovery."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from volute.plans import (
    breakdowns,
    cleaning,
    end_to_end,
    exploration,
    exports,
    features,
    field_detectors,
    plain_csv,
    quality,
    recipes,
    resampling,
    scoring,
    training,
    tuning,
)
from volute.streaming import backfill

JOB_MODULES = (
    exports,
    quality,
    cleaning,
    exploration,
    breakdowns,
    features,
    resampling,
    training,
    recipes,
    tuning,
    end_to_end,
    plain_csv,
    scoring,
    field_detectors,
    backfill,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' jobs by name. A job is a public function that takes ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
