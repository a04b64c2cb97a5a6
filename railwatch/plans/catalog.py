"""Look up the ready-to-run jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railwatch.plans import (
    alerting,
    core,
    learning,
    main_job,
    operations,
    quality,
    reports,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return every public function in the job modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            main_job,
            operations,
            core,
            streams,
            quality,
            upkeep,
            reports,
            alerting,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
