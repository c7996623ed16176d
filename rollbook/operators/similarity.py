"""Fuzzy string matching using equi-joins, with no false negatives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend
from rollbook.operators.skew import tiled_join
from rollbook.scratch import materialize


def edit_distance_join(
    left_df: DataFrame,
    left_text: str,
    right_df: DataFrame,
    right_text: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs whose strings are within ``max_edits``, with their ``distance``.

    Each right string is split into ``max_edits + 1`` segments. A match must contain some segment n
    unchanged and shifted by at most n positions (Li et al., Pass-Join, 2011).
    """
    num_segments = max_edits + 1
    segment_start = f"(_piece * _length) DIV {num_segments}"
    segment_length = f"((_piece + 1) * _length) DIV {num_segments} - {segment_start}"
    segment_ids = f"explode(sequence(0, {max_edits}))"

    index_df = extend(right_df, _length=f"length({right_text})", _piece=segment_ids)
    index_df = extend(
        index_df,
        _text=f"substring({right_text}, {segment_start} + 1, {segment_length})",
    )

    left_length = f"length({left_text})"
    candidate_lengths = f"explode(sequence(greatest({left_length} - {max_edits}, 0), {left_length} + {max_edits}))"
    probes_df = extend(extend(left_df, _length=candidate_lengths), _piece=segment_ids)
    probes_df = extend(
        probes_df, _shift=f"explode(sequence(-least(_piece, {segment_start}), _piece))"
    )
    probes_df = extend(
        probes_df,
        _text=f"substring({left_text}, {segment_start} + _shift + 1, {segment_length})",
    )

    distance_expr = f"levenshtein({left_text}, {right_text})"
    matches_df = tiled_join(
        materialize(probes_df), materialize(index_df), ["_length", "_piece", "_text"]
    )
    matches_df = matches_df.filter(f"{distance_expr} <= {max_edits}")
    return matches_df.selectExpr(
        *left_df.columns, *right_df.columns, f"{distance_expr} AS distance"
    ).distinct()


def find_single_typo_pairs(
    df: DataFrame, id_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return id pairs ``one < other`` with equal ``blocking_keys`` and strings one typo apart.

    Two strings are one typo apart if deleting at most one character from each makes them equal.
    This covers a substituted, missing, extra or moved character. Rows are joined on these deletion
    variants, so every joined pair is a match. Deduplicate rows with equal strings first.
    """
    deletions_df = extend(df, _cut=f"explode(sequence(1, length({text_col}) + 1))")
    # Deleting any character in a run of repeats gives the same variant, so only delete the last.
    is_run_end = f"substring({text_col}, _cut, 1) != substring({text_col}, _cut + 1, 1)"
    variant_expr = (
        f"concat(left({text_col}, _cut - 1), substring({text_col}, _cut + 1))"
    )
    variants_df = deletions_df.filter(
        f"_cut > length({text_col}) OR {is_run_end}"
    ).selectExpr(
        id_col, f"xxhash64({comma_join(blocking_keys)}, {variant_expr}) AS variant"
    )
    variants_df = materialize(variants_df)
    left_df = variants_df.toDF("one", "variant")
    right_df = variants_df.toDF("other", "variant")
    return (
        tiled_join(left_df, right_df, ["variant"])
        .filter("one < other")
        .drop("variant")
        .distinct()
    )
