"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlab.plans import (
    default_rates,
    evaluation,
    features,
    ingest,
    labeling,
    maintenance,
    portfolio,
    quality,
    records,
    scoring,
    training,
    training_table,
)
from loanlab.streaming import applications, performance

_MODULES = (
    ingest,
    records,
    labeling,
    training_table,
    maintenance,
    quality,
    features,
    training,
    scoring,
    evaluation,
    default_rates,
    portfolio,
    performance,
    applications,
)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
        and _is_job(member)
    }
