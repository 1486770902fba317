"""Run a domain's analyses as a DAG of steps, from source files to written results."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import materialize, run_concurrently
from tallyworks.sources.results import write_result
from tallyworks.sources.warehouse import Export, load_exports, open_tables

_log = logging.getLogger(__name__)

# Name of the single-row analysis with the summary metrics shown at the top of a dashboard.
HEADLINE = "headline"


class UnknownNameError(LookupError):
    """Raised when a report has no analysis, parameter or table with the requested name."""


def get_keyword_parameters(func: Callable[..., Any]) -> dict[str, Any]:
    """Return a function's keyword-only parameters, mapped to their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(func).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def materialized(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``func`` to materialize its result, so downstream steps do not recompute it."""

    @wraps(func)
    def wrapper(*inputs: Any, **parameters: Any) -> DataFrame:
        return materialize(func(*inputs, **parameters))

    return wrapper


class Step:
    """A function and the names of the tables or upstream steps that supply its arguments.

    The function's keyword-only arguments are the parameters that can be set for a run.

    ``reuses`` names shared steps whose results are passed as the next, optional arguments, so the
    function does not have to recompute them. They run only as part of the full report, so an
    analysis run on its own requires only its own tables.
    """

    def __init__(
        self, function: Callable[..., Any], *inputs: str, reuses: Sequence[str] = ()
    ):
        self.function = function
        self.inputs = inputs
        self.reuses = reuses
        self.parameters = get_keyword_parameters(function)

    def __call__(
        self, resolved: Mapping[str, Any], parameters: Mapping[str, Any]
    ) -> Any:
        kwargs = {
            name: value for name, value in parameters.items() if name in self.parameters
        }
        return self.function(*(resolved[name] for name in self.inputs), **kwargs)


@dataclass(frozen=True)
class Report:
    """The source tables and processing steps for one domain.

    Attributes:
        exports: The domain's tables and their source file formats.
        analyses: The output steps, each written to a directory of the same name.
        shared: Expensive intermediate steps used by several analyses, such as fitting a model.
            They are computed once per run and are not written as results.
    """

    exports: Sequence[Export]
    analyses: Mapping[str, Step]
    shared: Mapping[str, Step] = field(default_factory=dict)

    def parameters(self, *analyses: str) -> dict[str, Any]:
        """Return the parameters of ``analyses`` and their dependencies, with default values."""
        steps = self._steps_for(analyses).values()
        return {
            name: default for step in steps for name, default in step.parameters.items()
        }

    def run(
        self,
        spark: SparkSession,
        warehouse: str,
        output: str,
        *,
        sources: Mapping[str, str] | None = None,
        analysis: str | None = None,
        parameters: Mapping[str, Any] | None = None,
    ) -> dict[str, DataFrame]:
        """Run all analyses, or only ``analysis``, and return the written results by name.

        Tables listed in ``sources`` are first loaded from the given files; otherwise the warehouse
        is only read. Each result overwrites the previous one, so an interrupted run is safe to
        retry. Each parameter is passed to every step that declares it.
        """
        requested = list(self.analyses) if analysis is None else [analysis]
        sources, parameters = sources or {}, parameters or {}
        tables = {export.table.name: export.table for export in self.exports}
        _validate_names("analysis", requested, self.analyses)
        _validate_names("parameter", parameters, self.parameters(*requested))
        _validate_names("table", sources, tables)

        pending = self._steps_for(requested, reuse=analysis is None)
        inputs = {name for step in pending.values() for name in step.inputs}
        existing_tables = [
            table for name, table in tables.items() if name in inputs - sources.keys()
        ]
        resolved = open_tables(spark, existing_tables, warehouse)
        load_exports(spark, self.exports, sources, warehouse)
        resolved |= open_tables(spark, [tables[name] for name in sources], warehouse)

        def run_step(name: str) -> Any:
            _log.info("Computing %s", name)
            result = pending[name](resolved, parameters)
            return write_result(result, output, name) if name in requested else result

        while pending:
            ready = [
                name
                for name, step in pending.items()
                if not pending.keys() & step.inputs
            ]
            resolved |= zip(ready, run_concurrently(spark, run_step, ready))
            pending = {
                name: step for name, step in pending.items() if name not in ready
            }
        return {name: resolved[name] for name in requested}

    def _steps_for(self, names: Iterable[str], reuse: bool = False) -> dict[str, Step]:
        """Return the named steps and transitive dependencies, including ``reuses`` if ``reuse``."""
        steps = {}
        for name in names:
            if step := self.analyses.get(name) or self.shared.get(name):
                if reuse:
                    step = Step(step.function, *step.inputs, *step.reuses)
                steps |= self._steps_for(step.inputs, reuse) | {name: step}
        return steps


def _validate_names(kind: str, requested: Iterable[str], known: Iterable[str]) -> None:
    if unknown := sorted(set(requested) - set(known)):
        choices = ", ".join(known) or "none"
        raise UnknownNameError(
            f"Unknown {kind} {', '.join(unknown)}. The choices are: {choices}."
        )
