"""The two sides of the rating matrix: users and businesses."""

from __future__ import annotations

from enum import Enum


class Side(Enum):
    """An axis of the rating matrix: users are rows and businesses are columns."""

    USER = "user"
    BUSINESS = "business"

    @property
    def key(self) -> str:
        """Name of the column that holds this side's string id."""
        return f"{self.value}_id"

    @property
    def number(self) -> str:
        """Name of the column that holds this side's dense integer index."""
        return f"{self.value}_no"

    @property
    def other(self) -> Side:
        """The opposite side."""
        return Side.BUSINESS if self is Side.USER else Side.USER
