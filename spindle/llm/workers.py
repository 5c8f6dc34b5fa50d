"""Run this package's functions in Spark's Python workers.

Workers import the module that holds a function, so what it keeps (word caches,
loaded vocabularies) serves later tasks too. Where the package is not installed,
workers look for it in the folder the driver took it from.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa


def _imported(function: Callable) -> Callable[[], Callable]:
    module, name = function.__module__, function.__qualname__
    root = str(Path(sys.modules[__package__].__file__).parents[2])

    def found():
        import importlib
        import sys

        if root not in sys.path:
            sys.path.append(root)
        return getattr(importlib.import_module(module), name)

    return found


def on_workers(make: Callable, *args) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``make(*args)`` to a task's batches."""
    found = _imported(make)

    def run(batches):
        yield from found()(*args)(batches)

    return run


def on_groups(function: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``function`` for ``applyInPandas`` over groups."""
    found = _imported(function)

    def run(group):
        return found()(group)

    return run


def on_cogroups(function: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """``function`` for ``applyInPandas`` over cogroups."""
    found = _imported(function)

    def run(left, right):
        return found()(left, right)

    return run
