"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

The statements are not designed to scale and share no code with the plans, so the tests use them
as an independent check of the results.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_DEFINITIONS_FILE = "definitions.sql"


def load_plan_statements() -> dict[str, str]:
    """Load a complete statement for every plan expressible in SQL, keyed by plan name."""
    return _load_statements(files(__name__))


def load_baseline_statements() -> dict[str, str]:
    """Load the exact baseline queries for evaluating estimates and models, keyed by name."""
    return _load_statements(files(__name__) / "exact_parts")


def _load_statements(directory: Traversable) -> dict[str, str]:
    definitions = (files(__name__) / _DEFINITIONS_FILE).read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{definitions}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(directory.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _DEFINITIONS_FILE
    }
