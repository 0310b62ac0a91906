"""Custom exceptions raised by the jobs."""

from collections.abc import Sequence


class InputError(ValueError):
    """Raised when the input data or arguments are invalid."""


class MissingColumnsError(InputError):
    """Raised when required columns are missing. Lists them all so they can be fixed at once."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(
            f"Required columns are missing from {source}: {', '.join(columns)}"
        )
        self.columns = list(columns)


class TableExistsError(InputError):
    """Raised when the target table of a database load in ``fail`` mode already exists."""


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
