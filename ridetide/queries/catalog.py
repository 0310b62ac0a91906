"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ridetide.queries import (
    analyses,
    exploration,
    master,
    models,
    quality,
    streams,
    trips,
    weather,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            master,
            trips,
            weather,
            quality,
            exploration,
            analyses,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
