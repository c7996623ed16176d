"""Named validation rules, all evaluated in one projection."""

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend


class Rules:
    """SQL conditions that a valid row must satisfy, in the order failures are reported.

    :meth:`check` adds one flag column per rule. The other methods return SQL expressions over
    those flags, for the named rules or for all rules by default.
    """

    def __init__(self, **conditions: str):
        self._conditions = conditions
        self.names = tuple(conditions)
        self.flags = tuple(map(self.broken, conditions))

    def check(self, df: DataFrame) -> DataFrame:
        """Add a failure flag for each rule. A condition that evaluates to null is a failure."""
        flags = {
            self.broken(name): f"({condition}) IS NOT TRUE"
            for name, condition in self._conditions.items()
        }
        return extend(df, **flags)

    def broken(self, name: str) -> str:
        if name not in self._conditions:
            raise KeyError(name)
        return f"breaks_{name}"

    def any_broken(self, *names: str) -> str:
        return "(" + " OR ".join(map(self.broken, names or self.names)) + ")"

    def none_broken(self) -> str:
        """Return a single predicate for valid rows, which Spark won't push down rule by rule."""
        return f"({self.first_broken()} IS NULL)"

    def first_broken(self, *names: str) -> str:
        """Return an expression for the name of the first failed rule, or null if all pass."""
        return f"coalesce({self._labels(names)})"

    def all_broken(self, *names: str) -> str:
        """Return an expression for the comma-separated names of the failed rules."""
        return f"concat_ws(',', {self._labels(names)})"

    def _labels(self, names: tuple[str, ...]) -> str:
        return comma_join(
            f"if({self.broken(name)}, '{name}', NULL)" for name in names or self.names
        )

    def __add__(self, other: "Rules") -> "Rules":
        return Rules(**self._conditions, **other._conditions)
