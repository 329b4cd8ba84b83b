"""Named stages, built-in or user-defined, and pipelines composed of them.

A stage is any function that takes and returns a point cloud. A pipeline only composes such functions,
so Spark optimizes it as one plan.
"""

from __future__ import annotations

import inspect
import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame

from pointframe.cloud import validate_cloud
from pointframe.functions.crs import require_known_crs
from pointframe.operators.pointwise import filter_box, scale, swap_xy, translate
from pointframe.operators.reproject import reproject
from pointframe.operators.thinning import decimate, take_chunks
from pointframe.operators.user_functions import map_chunks, map_points

StageFunction = Callable[..., DataFrame]

_NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:e[+-]?[0-9]+)?"
_BOUND = rf"(?:{_NUMBER}|-?inf)"

# Regexes for the lowercased command-line text after each standard stage's name. Valid in both Python and Spark.
ARGUMENT_PATTERNS = {
    "translate": rf"(?:={_NUMBER}(?:,{_NUMBER}){{0,2}})?",
    "scale": rf"(?:={_NUMBER}(?:,{_NUMBER}){{0,2}})?",
    "filter": rf"(?:={_BOUND}(?:,{_BOUND}){{0,5}})?",
    "decimate": r"=(?=0*[1-9])[0-9]{1,18}",
    "reproject": r"=[^,]+,[^,]+",
}
_BUILT_IN: dict[str, StageFunction] = {
    "translate": translate,
    "scale": scale,
    "filter": filter_box,
    "decimate": decimate,
    "reproject": reproject,
    "swap_xy": swap_xy,
    "take": take_chunks,
    "map_points": map_points,
    "map_chunks": map_chunks,
}


@dataclass(frozen=True)
class Stage:
    """A stage function with bound arguments. Calling it validates that its input and output are point clouds."""

    name: str
    function: StageFunction
    args: tuple = ()
    kwargs: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        try:
            inspect.signature(self.function).bind(None, *self.args, **self.kwargs)
        except TypeError as error:
            raise TypeError(f"Stage {self.name}: {error}") from None

    @property
    def arguments(self) -> dict[str, Any]:
        """The bound arguments by parameter name, including defaults."""
        bound = inspect.signature(self.function).bind(None, *self.args, **self.kwargs)
        bound.apply_defaults()
        return bound.arguments

    def __call__(self, points: DataFrame) -> DataFrame:
        validate_cloud(points, f"The input of stage {self.name}")
        return validate_cloud(
            self.function(points, *self.args, **self.kwargs),
            f"The output of stage {self.name}",
        )


def typed_argument(argument: str) -> int | float | str:
    """Parse a command-line argument as an int or float, returning non-numeric text unchanged."""
    if re.fullmatch(r"[0-9]{1,18}", argument):
        return int(argument)
    if not re.fullmatch(_BOUND, argument.lower()):
        return argument
    if math.isinf(float(argument)) and "inf" not in argument.lower():
        raise ValueError(f"The number {argument} is too large")
    return float(argument)


class StageLibrary:
    """A case-insensitive registry of stage functions, initialized with the built-in stages."""

    def __init__(self) -> None:
        self._functions = dict(_BUILT_IN)

    def define(self, name: str) -> Callable[[StageFunction], StageFunction]:
        """Return a decorator that registers a function ``(points, ...) -> points`` under ``name``."""

        def register(function: StageFunction) -> StageFunction:
            if self._functions.setdefault(name.lower(), function) is not function:
                raise ValueError(f"There is already a stage named {name}")
            return function

        return register

    def stage(self, name: str, /, *args: Any, **kwargs: Any) -> Stage:
        """Build the named stage with the given arguments. Fails fast on unknown names and keywords."""
        if name.lower() not in self._functions:
            raise ValueError(
                f"Unknown stage {name!r}; the known ones are {', '.join(self._functions)}"
            )
        return Stage(name.lower(), self._functions[name.lower()], args, kwargs)

    def from_text(self, text: str) -> Stage:
        """Parse a stage from one command-line token: ``name`` or ``name=a,b,...``."""
        name, separator, raw_args = text.partition("=")
        if not re.fullmatch(
            ARGUMENT_PATTERNS.get(name.lower(), ".*"), (separator + raw_args).lower()
        ):
            raise ValueError(f"Bad arguments in {text!r}")
        stage = self.stage(
            name, *map(typed_argument, raw_args.split(",") if separator else ())
        )
        if stage.function in (map_points, map_chunks):
            raise ValueError(
                f"Stage {stage.name} needs a function, so it can't be given as text"
            )
        if stage.function is reproject:
            for crs in stage.args:
                require_known_crs(crs)
        return stage


def run_stages(
    points: DataFrame,
    stages: Iterable[Stage | str],
    library: StageLibrary | None = None,
) -> DataFrame:
    """Apply stages in order. All are validated before the first is applied."""
    for stage in as_stages(stages, library):
        points = stage(points)
    return points


def chunks_needed(stages: Iterable[Stage]) -> int | None:
    """Return the number of leading chunks a pipeline needs, or None if no limit can be pushed down.

    Only the leading built-in stages are considered, since they are known to process chunks independently.
    """
    built_in_prefix = takewhile(
        lambda stage: stage.function in _BUILT_IN.values(), stages
    )
    return min(
        (
            stage.arguments["n"]
            for stage in built_in_prefix
            if stage.function is take_chunks
        ),
        default=None,
    )


def as_stages(
    stages: Iterable[Stage | str], library: StageLibrary | None = None
) -> list[Stage]:
    """Return a list of ``Stage`` objects, parsing any stages given as command-line text."""
    library = library or StageLibrary()
    return [
        library.from_text(stage) if isinstance(stage, str) else stage
        for stage in stages
    ]
