"""Find pairs of members within a group that co-occur in at least a given number of events.

Each group's events are numbered and split into blocks of 64, so a member's attendance in a block
is a bitmask and two members' shared events are a bitwise AND. This avoids generating pairs per
event, and spreads a large group over as many tasks as it has blocks.

Two exact filters (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning", 2006) keep hot events, those with the most members, from generating candidate
pairs. The size filter drops members with too few events. The prefix filter counts the group's
`min_shared - 1` hottest events only for pairs that also co-occur elsewhere, since any
`min_shared` shared events must include at least one other event.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.runtime import checkpoint

EVENTS_PER_BLOCK = 64

_HOT_BLOCK = 0


def find_co_occurrences(
    events: DataFrame, attendance: DataFrame, group_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Return each group's pairs (`member_a` < `member_b`) sharing at least `min_shared` events.

    `events` has a `value` and a `number` that counts from 1 within each group, ideally in
    descending order of attendance. `attendance` maps each `member` to an event `number` and may
    contain duplicates. The result has each pair's count of shared `events`, the count with a
    `positive` value, and the `total` of their values.
    """
    if not 1 <= min_shared <= EVENTS_PER_BLOCK:
        raise ValueError(f"min_shared must lie between 1 and {EVENTS_PER_BLOCK}")
    # Offset the event numbers so that hot events fill the end of block 0 and the rest start at block 1.
    bit_index = f"(number + {EVENTS_PER_BLOCK - min_shared})"
    position_cols = {
        "block": F.expr(f"{bit_index} DIV {EVENTS_PER_BLOCK}"),
        "bit": F.expr(f"int({bit_index} % {EVENTS_PER_BLOCK})"),
    }
    blocks = (
        events.withColumns(position_cols)
        .groupBy(*group_cols, "block")
        .agg(
            F.expr("collect_list((bit, double(value) AS value)) AS events"),
            F.expr("bit_or(if(value > 0, shiftleft(1L, bit), 0)) AS positive"),
        )
    )
    masks = _build_member_bitmasks(
        attendance.withColumns(position_cols), group_cols, min_shared
    )
    total_expr = "aggregate(events, 0D, (sum, event) -> sum + getbit(shared, event.bit) * event.value)"
    return (
        _intersect_bitmasks(masks, group_cols)
        .join(blocks, [*group_cols, "block"])
        .groupBy(*group_cols, "member_a", "member_b")
        .agg(
            F.expr("sum(bit_count(shared)) AS events"),
            F.expr("sum(bit_count(shared & positive)) AS positive"),
            F.expr(f"sum({total_expr}) AS total"),
        )
        .filter(F.col("events") >= min_shared)
    )


def _build_member_bitmasks(
    attendance: DataFrame, group_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Build a `mask` per member and non-hot block, with the member's hot block mask in `crowded`.

    Members with fewer than `min_shared` events are dropped.
    """
    member_key = [*group_cols, "member"]
    masks = checkpoint(
        attendance.groupBy(*member_key, "block").agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS mask")
        )
    )
    eligible_members = (
        masks.groupBy(*member_key)
        .agg(
            F.expr("sum(bit_count(mask)) AS attended"),
            F.expr(f"bit_or(if(block = {_HOT_BLOCK}, mask, 0)) AS crowded"),
        )
        .filter(F.col("attended") >= min_shared)
        .drop("attended")
    )
    return masks.filter(F.col("block") != _HOT_BLOCK).join(eligible_members, member_key)


def _intersect_bitmasks(masks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `shared` event bitmask per block for each pair co-occurring in a non-hot block."""
    left, right = (
        masks.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("member", "mask", "crowded")}
        )
        for side in "ab"
    )
    stack_expr = (
        f"stack(2, block, mask_a & mask_b, {_HOT_BLOCK}L, crowded_a & crowded_b)"
    )
    return (
        left.join(right, [*group_cols, "block"])
        .filter("member_a < member_b AND mask_a & mask_b != 0")
        .selectExpr(
            *group_cols, "member_a", "member_b", f"{stack_expr} AS (block, shared)"
        )
        .filter("shared != 0")
        .distinct()
    )
