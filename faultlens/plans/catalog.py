"""Registry of reports by name, with helpers to inspect and validate their options."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from faultlens.plans import (
    cohorts,
    data_quality,
    kpi,
    lifetime,
    monitoring,
    panels,
    prediction,
    root_cause,
    traceability,
)

REPORT_MODULES = (
    data_quality,
    kpi,
    root_cause,
    traceability,
    monitoring,
    lifetime,
    prediction,
    cohorts,
    panels,
)
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_report_options(name: str) -> dict[str, inspect.Parameter]:
    """Return a report's parameters, excluding the leading session and data directory."""
    if name not in REPORTS:
        raise ValueError(f"there is no report {name}")
    return dict(list(inspect.signature(REPORTS[name]).parameters.items())[2:])


def validate_request(name: str, options: Mapping[str, object]) -> None:
    """Raise ``ValueError`` if the report or any of the given options is unknown."""
    if unknown := sorted(options.keys() - get_report_options(name).keys()):
        raise ValueError(f"{name} has no option {', '.join(unknown)}")
