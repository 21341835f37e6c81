"""Exception types that callers may want to handle separately."""


class ColumnError(ValueError):
    """A requested column is missing or has an unsupported type."""


class HeaderError(ValueError):
    """A CSV header does not match the declared columns."""


class FoldError(ValueError):
    """A validation fold cannot be scored, because it is empty or its label is constant."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class NoRowsError(ValueError):
    """There are no valid rows to fit a required model on."""
