"""Errors raised before a job writes any output, and required-column validation."""

from collections.abc import Collection, Sequence


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str], dataset_name: str = "the input"):
        super().__init__(f"{dataset_name} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


class MissingTableError(ValueError):
    """Raised when a required table does not exist in the catalog."""

    def __init__(self, name: str):
        super().__init__(f"table {name} does not exist")
        self.name = name


def to_name_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_columns(
    columns: Collection[str],
    required: str | Sequence[str],
    dataset_name: str = "the input",
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Matching is case-sensitive."""
    if missing := [name for name in to_name_list(required) if name not in columns]:
        raise MissingColumnsError(missing, dataset_name)
