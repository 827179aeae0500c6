"""Tracked keywords and the rules for assigning one to a post or an exported line."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, element_at, lit, lower, when


@dataclass(frozen=True)
class Keywords:
    """Keywords in order of precedence. The last is the fallback when no other keyword matches."""

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        distinct_names = {name.lower() for name in self.names}
        if len(self.names) < 2 or len(distinct_names) < len(self.names):
            raise ValueError("give at least two keywords, all different")
        if any(not name or set(name) & set(',"\r\n') for name in self.names):
            raise ValueError(
                "a keyword must be non-empty and fit an unquoted CSV field"
            )

    def label(self, cleaned_text: Column) -> Column:
        """Return the first keyword with a case-insensitive substring match, or the fallback."""
        return self._first(lower(cleaned_text).contains)

    def bucket(self, stored_label: Column) -> Column:
        """Return the keyword equal to a stored label, ignoring case, or the fallback."""
        return self._first(lower(stored_label).eqNullSafe)

    def place_of(self, name: Column) -> Column:
        """Return a keyword's 1-based position in the order of precedence."""
        return array_position(lit(list(self.names)), name).cast("int")

    def name_at(self, position: Column) -> Column:
        """Return the keyword at a 1-based position. Inverse of ``place_of``."""
        return element_at(lit(list(self.names)), position)

    def pair(self) -> tuple[str, str]:
        """Return the keywords for a job that compares exactly two."""
        if len(self.names) != 2:
            raise ValueError(f"this job compares two keywords, not {len(self.names)}")
        return self.names

    def _first(self, predicate: Callable[[str], Column]) -> Column:
        *candidates, fallback = self.names
        match_exprs = [when(predicate(name.lower()), name) for name in candidates]
        return coalesce(*match_exprs, lit(fallback))


DEFAULT_KEYWORDS = Keywords(("Corv", "Nuvel"))
