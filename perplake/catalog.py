"""Job discovery: a job added to a scanned module is automatically exposed on the command line."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from perplake.streaming.job import StreamJob

BATCH_MODULES = ("perplake.ingest", "perplake.plans", "perplake.sources.call_results")
# Names of the parameters that specify a job's output location.
DESTINATIONS = ("output_dir", "warehouse")


def _iter_public_members(*root_modules: str) -> Iterator[tuple[str, object]]:
    for root in root_modules:
        submodules = pkgutil.walk_packages(
            getattr(import_module(root), "__path__", []), f"{root}."
        )
        for module in (root, *(module_info.name for module_info in submodules)):
            for name, member in vars(import_module(module)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module
                ):
                    yield name, member


def _is_batch_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    has_job_parameters = required[:2] == ["spark", "data_dir"] and set(
        required[2:]
    ) <= set(DESTINATIONS)
    return has_job_parameters and signature.return_annotation is DataFrame


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find functions that return a DataFrame and require only `spark`, `data_dir` and possibly an output location."""
    return {
        name: member
        for name, member in _iter_public_members(*BATCH_MODULES)
        if _is_batch_job(member)
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    return {
        name: member
        for name, member in _iter_public_members("perplake.streaming")
        if inspect.isclass(member)
        and issubclass(member, StreamJob)
        and not inspect.isabstract(member)
    }
