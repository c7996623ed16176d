"""Mixing sources to target weights by Pfair scheduling (Baruah et al. 1996), in built-in functions.

A source's documents are shuffled, laid end to end and cut into blocks of equal size. With weight w,
its block k (from 0) is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Every
slot takes the released block with the earliest deadline. After any number t of slots, each source
has then had its w * t blocks, give or take less than one.

Weights are whole shares, so the schedule repeats after as many slots as there are shares. Only that
one period is worked out; all other blocks find their slots by arithmetic.
"""

from collections.abc import Mapping
from enum import Enum
from math import gcd

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join, quote_literal
from rollbook.llm.corpus import DOC_ID, restore_columns, prefix_columns
from rollbook.llm.pfair import schedule_period
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.operators.ordering import number_rows
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.scratch import materialize, materialise_with_metrics


class SourcePool(Enum):
    OTHERS = "all sources that have no share of their own"


type Source = str | None | SourcePool
type Shares = DataFrame | Mapping[Source, int]

MAX_PERIOD = 10_000
_SOURCE = "CAST(source AS STRING)"
_SOURCE_KEY = f"coalesce(concat('=', {_SOURCE}), '')"
_TEXT_BYTES = "bigint(greatest(octet_length(text), 1))"
_RESULT_COLUMNS = (
    "weight",
    "block",
    "block_offset",
    "release",
    "deadline",
    "slot",
    "in_mix",
)


def compute_temperature_shares(
    docs: DataFrame,
    exponent: float = 0.5,
    least_kept: float = 0.75,
    block_bytes: int = 4096,
) -> DataFrame:
    """Every ``source`` with a ``share`` in proportion to its bytes to the ``exponent``.

    That favours small sources, but none beyond what it can supply to a mix of ``least_kept`` of
    the corpus. A share is the source's part of that mix in blocks, rounded up, so it is at least 1.
    Mix with the same ``block_bytes``.
    """
    rows = docs.selectExpr(f"{_SOURCE} AS source", f"{_TEXT_BYTES} AS bytes")
    sizes = aggregate_by(
        rows, ["source"], bytes="sum(bytes)", appeal=f"pow(sum(bytes), {exponent}D)"
    )
    sizes, total, appeal = materialise_with_metrics(
        sizes, "coalesce(sum(bytes), 0)", "sum(appeal)"
    )

    # What exhausted sources can't supply raises the rate of the others, which may exhaust more.
    rate, supplied = 0.0, 0
    while appeal:
        rate = max(rate, (least_kept * total - supplied) / appeal)
        before = supplied
        exhausted = f"bytes <= {rate}D * appeal"
        supplied, appeal = sizes.selectExpr(
            f"sum(if({exhausted}, bytes, 0))", f"sum(if({exhausted}, 0, appeal))"
        ).first()
        if supplied == before:
            break
    blocks = f"round(least(bytes, {rate}D * appeal), 3) / {block_bytes}"
    return sizes.selectExpr("source", f"greatest(ceil({blocks}), 1) AS share")


def mix_sources(
    docs: DataFrame, shares: Shares, block_bytes: int = 4096, seed: int = 0
) -> DataFrame:
    """Every row with its place in the mix; read it in the order of ``slot`` and ``block_offset``.

    ``shares`` is a table of any size with one whole ``share`` per ``source``, or a mapping whose
    shares add up to at most ``MAX_PERIOD`` in lowest terms.

    Adds the source's ``weight``, the ``block`` in which the text starts and the ``block_offset``
    there, that block's ``release``, ``deadline`` and ``slot``, and ``in_mix``. The mix ends at the
    first slot whose source has run out; later rows keep their slots, but aren't ``in_mix``.

    A null source is the source ``None``. Rows of a source without a share have nulls and aren't in
    the mix, and the share of a source without rows lapses. An empty or null text counts as one
    byte. Of equal deadlines, that of the source named first goes first; a table counts as sorted.
    """
    origin, lanes = _build_lanes(docs, shares)
    buckets = 4 * get_shuffle_partitions(docs)
    draw = f"xxhash64({seed}, {DOC_ID}, text)"
    rows = prefix_columns(
        docs,
        f"{origin} AS origin",
        f"{_TEXT_BYTES} AS bytes",
        f"{draw} AS draw",
        f"shiftright(shiftright({draw}, 32) * {buckets}, 32) AS bucket",
    )
    totals = materialize(aggregate_by(rows, ["origin", "bucket"], bytes="sum(bytes)"))
    supply = aggregate_by(
        totals, ["origin"], supply=f"(sum(bytes) - 1) DIV {block_bytes} + 1"
    )
    lanes = lanes.join(supply, "origin")
    if isinstance(shares, Mapping):
        lanes = _reduce_shares(lanes)
    lanes, period, last_lane = materialise_with_metrics(
        lanes, "coalesce(sum(share), 1)", "coalesce(max(lane), 0)"
    )

    first_gap = (
        f"min(if(supply % share = turn, supply DIV share * {period} + place, NULL))"
    )
    timetable, end = materialise_with_metrics(
        schedule_period(lanes, period, last_lane).join(lanes.drop("origin"), "lane"),
        f"coalesce({first_gap}, 0)",
    )

    blocks = extend(
        _with_offsets(rows, totals.join(lanes, "origin", "left")),
        block=f"if(share > 0, offset DIV {block_bytes}, NULL)",
        block_offset=f"if(share > 0, offset % {block_bytes}, NULL)",
    )
    # Rows without a share match no turn, and their offsets keep them from meeting in one task.
    turns = extend(blocks, turn="coalesce(block % share, offset)")
    scheduled = extend(
        turns.join(timetable.select("lane", "turn", "place"), ["lane", "turn"], "left"),
        weight=f"share / {period}",
        release=f"block * {period} DIV share",
        deadline=f"((block + 1) * {period} + share - 1) DIV share",
        slot=f"block DIV share * {period} + place",
    )
    return restore_columns(
        extend(scheduled, in_mix=f"coalesce(slot < {end}, false)"), *_RESULT_COLUMNS
    )


def select_mixed_rows(docs: DataFrame, shares: Shares, **options: int) -> DataFrame:
    """The rows that ``mix_sources`` puts in the mix, unchanged and in its order."""
    mixed = mix_sources(
        prefix_columns(docs, "doc_id", "text", "source"), shares, **options
    )
    return restore_columns(mixed.filter("in_mix").orderBy("slot", "block_offset"))


def _build_lanes(docs: DataFrame, shares: Shares) -> tuple[str, DataFrame]:
    """SQL for a row's ``origin``, never null, and the ``lane`` and ``share`` of those with one."""
    if isinstance(shares, Mapping):
        sources = [source for source, share in shares.items() if share > 0]
        lanes = [(lane, lane, shares[source]) for lane, source in enumerate(sources)]
        schema = "origin INT, lane BIGINT, share BIGINT"
        return _lane_index_expr(sources), create_local_df(
            docs.sparkSession, lanes, schema
        )
    keyed = shares.selectExpr(f"{_SOURCE_KEY} AS origin", "bigint(share) AS share")
    return _SOURCE_KEY, number_rows(keyed.filter("share > 0"), "lane", ["origin"])


def _reduce_shares(lanes: DataFrame) -> DataFrame:
    shares = [lane.share for lane in lanes.select("share").collect()]
    divisor = gcd(*shares) or 1
    if (period := sum(shares) // divisor) > MAX_PERIOD:
        raise ValueError(
            f"shares may add up to {MAX_PERIOD} in lowest terms, not {period}"
        )
    return lanes.selectExpr("* EXCEPT (share)", f"share DIV {divisor} AS share")


def _lane_index_expr(sources: list[Source]) -> str:
    """SQL for the place of a row's source among ``sources``; -1 if it has none."""
    otherwise = sources.index(SourcePool.OTHERS) if SourcePool.OTHERS in sources else -1
    of_null = sources.index(None) if None in sources else otherwise
    named = [
        f"{quote_literal(s)}, {lane}"
        for lane, s in enumerate(sources)
        if isinstance(s, str)
    ]
    of_name = (
        f"try_element_at(CAST(map({comma_join(named)}) AS MAP<STRING, INT>), {_SOURCE})"
    )
    return f"if(source IS NULL, {of_null}, coalesce({of_name}, {otherwise}))"


def _with_offsets(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each row's ``lane`` and ``share``, and its ``offset`` there by ascending ``draw``.

    A bucket is a range of draws. Rows are summed within their bucket and only the buckets' totals
    across the lane, so a large source is spread over all tasks.
    """
    keys = ["origin", "bucket"]
    before = "sum(bytes) OVER (PARTITION BY origin ORDER BY bucket) - bytes"
    starts = totals.selectExpr(*keys, "lane", "share", f"{before} AS bucket_start")
    within = "sum(bytes) OVER (PARTITION BY origin, bucket ORDER BY draw ROWS UNBOUNDED PRECEDING)"
    return extend(rows.join(starts, keys), offset=f"bucket_start + {within} - bytes")
