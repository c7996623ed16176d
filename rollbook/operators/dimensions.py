"""Get-or-create for dimension tables that map names to surrogate ids."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join, normalise_name
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.ordering import (
    get_earliest_candidates,
    number_rows_in_write_order,
)
from rollbook.operators.skew import is_broadcastable, lookup_join
from rollbook.scratch import materialize, materialise_with_metrics


@dataclass(frozen=True)
class Dimension:
    """A dimension table with surrogate ids, whose names are unique within the ``scope`` columns.

    Rows reference a member through the join key ``key``, which is the name normalised by ``fold``.
    Names with equal keys resolve to the same member; pass ``fold=str`` for exact matching.
    """

    id: str
    name: str
    key: str
    scope: tuple[str, ...] = ()
    fold: Callable[[str], str] = normalise_name

    @property
    def _match(self) -> list[str]:
        return [*self.scope, self.key]

    def stored_members(self, existing: DataFrame) -> DataFrame:
        """Deduplicate the existing rows by key, keeping the row with the lowest id."""
        keyed = extend(existing, **{self.key: self.fold(self.name)})
        deduplicated = aggregate_by(
            keyed, self._match, _row=f"min(struct({self.id}, {self.name}))"
        )
        return deduplicated.selectExpr(*self._match, "_row.*")

    def _tally(
        self,
        source: DataFrame,
        name_expr: str,
        order_by: Sequence[str],
        existing: DataFrame,
    ) -> DataFrame:
        """Aggregate the union of source and existing rows into one row per member."""
        name_variants = get_earliest_candidates(
            extend(source, _spelling=name_expr),
            [*self.scope, "_spelling"],
            order_by,
            _mentions="count(_spelling)",
        )
        name_variants = extend(name_variants, **{self.key: self.fold("_spelling")})
        mention_expr = (
            f"struct({comma_join(order_by)}, _spelling AS spelling) AS _mention"
        )
        keyed = extend(existing, **{self.key: self.fold(self.name)})
        combined = name_variants.selectExpr(
            *self._match, mention_expr, "_mentions"
        ).unionByName(
            keyed.selectExpr(*self._match, f"struct({self.id}, {self.name}) AS _row"),
            allowMissingColumns=True,
        )
        members = aggregate_by(
            combined,
            self._match,
            first_mention="min(_mention)",
            mentions="coalesce(sum(_mentions), 0)",
            _row="min(_row)",
            _last_id=f"max(_row.{self.id})",
        )
        return members.selectExpr("* EXCEPT (_row)", "_row.*")

    def resolve(
        self,
        source: DataFrame,
        name_expr: str,
        order_by: Sequence[str],
        existing: DataFrame,
    ) -> DataFrame:
        """Look up the members referenced in ``source`` without creating new ones.

        Each row has ``mentions``, ``first_mention``, and the existing id and name, if any.
        """
        return (
            self._tally(source, name_expr, order_by, existing)
            .filter("mentions > 0")
            .drop("_last_id")
        )

    def get_or_create(
        self,
        source: DataFrame,
        name_expr: str,
        order_by: Sequence[str],
        existing: DataFrame,
    ) -> DataFrame:
        """Return one row per referenced member, with its id, name, ``is_new`` and ``mentions``.

        A new member takes its name from its first occurrence by ``order_by``. New ids are assigned
        in that order after the largest existing id, so they don't depend on the partitioning.
        """
        members = self._tally(source, name_expr, order_by, existing)
        members = members.filter(f"mentions > 0 OR {self.id} IS NOT NULL")
        # Null ids sort first, so new members get row numbers starting at 1.
        members, max_id = materialise_with_metrics(
            members.orderBy(self.id, "first_mention"), "max(_last_id)"
        )
        members = number_rows_in_write_order(members, "number").filter("mentions > 0")
        members = members.selectExpr(
            *self._match,
            f"coalesce({self.id}, {max_id or 0} + number) AS {self.id}",
            f"coalesce({self.name}, first_mention.spelling) AS {self.name}",
            f"{self.id} IS NULL AS is_new",
            "mentions",
        )
        return members if is_broadcastable(members) else materialize(members)

    def are_few(self, members: DataFrame) -> bool:
        """Return whether :meth:`with_ids` can broadcast the members and so avoid a shuffle."""
        return is_broadcastable(members.selectExpr(*self._match, self.id))

    def with_ids(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Add the id of the member each row references, or null if it isn't in ``members``."""
        return lookup_join(df, members.selectExpr(*self._match, self.id), self._match)
