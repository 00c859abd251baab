"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staylens.plans import (
    drug_ratings,
    follow_up,
    ingestion,
    loading,
    model_tuning,
    patterns,
    preparation,
    profiling,
    quality,
    readmissions,
    risk_models,
    screening,
    stays,
)

MODULES = (
    ingestion,
    preparation,
    loading,
    quality,
    stays,
    drug_ratings,
    readmissions,
    follow_up,
    profiling,
    screening,
    patterns,
    risk_models,
    model_tuning,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the query modules that require only ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
