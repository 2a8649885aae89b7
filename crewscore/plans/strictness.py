"""Error reporting for strict loads."""

from pyspark.sql import DataFrame

_MAX_ERROR_EXAMPLES = 5


class StrictLoadError(ValueError):
    """Raised when a strict load encounters invalid input that a non-strict load would record and skip."""


def raise_on_problems(problems: DataFrame, description: str) -> None:
    """Raise ``StrictLoadError`` with a few example rows if ``problems`` is not empty."""
    examples = [str(row.asDict()) for row in problems.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise StrictLoadError(f"{description}, among them: {'; '.join(examples)}")
