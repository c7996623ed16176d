"""Compute one period of an earliest-deadline-first Pfair schedule for any number of lanes.

The period is split into intervals (``stretch``) that are scheduled in parallel (Dekel and Sahni
1983). A block whose release and deadline fall within one interval is scheduled there. The others,
at most one per lane and boundary, are first assigned to an interval. The result is identical to
that of sequential slot-by-slot scheduling.
"""

from pyspark.sql import DataFrame

from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.scratch import materialize

_STRETCH = 1024


def schedule_period(lanes: DataFrame, period: int, max_lane: int) -> DataFrame:
    """Return the scheduled ``lane`` and its ``turn`` number for each slot (``place``) in the period.

    ``lanes`` has a ``share`` for each ``lane``, and the shares sum to ``period``. Deadline ties are
    broken in favour of the lower lane.
    """
    blocks = materialize(_build_blocks(lanes, period, max_lane))
    positions = _assign_positions(_assign_intervals(blocks))
    return blocks.join(positions, "priority").select("lane", "turn", "place")


def _build_blocks(lanes: DataFrame, period: int, max_lane: int) -> DataFrame:
    """Build one row per turn with its release, deadline and unique ``priority`` (lowest first)."""
    chunks = extend(lanes, first=f"explode(sequence(0L, share - 1, {_STRETCH}L))")
    turns = chunks.repartition(
        get_shuffle_partitions(lanes), "lane", "first"
    ).selectExpr(
        "lane",
        "share",
        f"explode(sequence(first, least(first + {_STRETCH}, share) - 1)) AS turn",
    )
    windows = extend(
        turns,
        release=f"turn * {period} DIV share",
        deadline=f"((turn + 1) * {period} + share - 1) DIV share",
    )
    return extend(windows, priority=f"deadline * {max_lane + 1} + lane")


def _assign_intervals(blocks: DataFrame) -> DataFrame:
    """Return each block's ``priority``, assigned interval (``stretch``) and ``release`` within it."""
    blocks = extend(blocks, stretch=f"release DIV {_STRETCH}")
    blocks = extend(blocks, crosses=f"deadline > (stretch + 1) * {_STRETCH}")
    # A block that overflows its interval even without an earlier backlog moves to the next one.
    local_positions = _assign_positions(blocks).select("priority", "place")
    arrivals = blocks.join(local_positions, "priority").selectExpr(
        "priority", "crosses", f"least(place DIV {_STRETCH}, stretch + 1) AS time"
    )
    steps = aggregate_by(
        arrivals,
        ["time"],
        room=f"{_STRETCH} - count_if(NOT crosses)",
        arrivals="collect_list(if(crosses, priority, NULL))",
    )
    assignments = materialize(
        _run_priority_queues(steps, []).select("priority", "time")
    )
    return blocks.join(assignments, "priority", "left").selectExpr(
        "priority",
        "coalesce(time, stretch) AS stretch",
        f"greatest(release, time * {_STRETCH}) AS release",
    )


def _assign_positions(blocks: DataFrame) -> DataFrame:
    """Return the ``place`` of each ``priority``, running each interval until its queue is empty."""
    blocks = blocks.repartition(get_shuffle_partitions(blocks), "stretch")
    releases = extend(blocks, time="release")
    steps = aggregate_by(
        releases, ["stretch", "time"], arrivals="collect_list(priority)"
    )
    gap_to_next = "lead(time) OVER (PARTITION BY stretch ORDER BY time) - time"
    total_arrivals = "sum(size(arrivals)) OVER (PARTITION BY stretch ORDER BY time)"
    scheduled = _run_priority_queues(
        extend(steps, room=f"coalesce({gap_to_next}, {total_arrivals})"), ["stretch"]
    )
    return scheduled.selectExpr("priority", "time + rank AS place")


def _run_priority_queues(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Simulate one priority queue per key.

    At each ``time``, enqueue the ``arrivals`` and dequeue up to ``room`` of the lowest values.
    Return the ``time`` at which each ``priority`` was dequeued and its ``rank`` within that step.
    """
    next_state_expr = """named_struct(
        'waiting', slice(queue, step.room + 1, size(queue)),
        'served', array_append(state.served, slice(queue, 1, step.room)))"""
    dequeued_expr = f"""aggregate(
        steps,
        named_struct('waiting', CAST(array() AS ARRAY<BIGINT>),
                     'served', CAST(array() AS ARRAY<ARRAY<BIGINT>>)),
        (state, step) -> transform(
            array(sort_array(concat(state.waiting, step.arrivals))), queue -> {next_state_expr})[0]
        ).served"""
    sorted_steps_expr = (
        "sort_array(collect_list(struct(time, int(room) AS room, arrivals)))"
    )
    with_time_expr = (
        f"zip_with(steps, {dequeued_expr}, (step, chosen) -> struct(step.time, chosen))"
    )
    dequeued = aggregate_by(steps, keys, steps=sorted_steps_expr).selectExpr(
        f"inline({with_time_expr}) AS (time, chosen)"
    )
    return dequeued.selectExpr("time", "posexplode(chosen) AS (rank, priority)")
