"""Exceptions that callers can handle."""


class UnusableInputError(ValueError):
    """The input is empty, is missing a required column or has no usable rows."""


class UnknownTableError(ValueError):
    """The name is not one of the store's published tables."""


class InvalidDatesError(UnusableInputError):
    """An imported CSV contains non-missing date values that cannot be parsed."""

    def __init__(self, row_count: int, invalid_count: int, example: str):
        super().__init__(
            f"{invalid_count} of {row_count} dates cannot be read, like {example!r}."
        )
        self.rows = row_count
        self.broken_dates = invalid_count
