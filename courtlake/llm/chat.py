r"""Convert conversations into prefix-target examples for supervised fine-tuning.

Each assistant turn produces one example: all preceding turns are the context, and the loss mask
covers only the reply. A turn is formatted as `### role: text</turn>` followed by a newline.
In roles and texts, `\`, `###` and `</turn>` are escaped as `\b`, `\h` and `\e`, and a colon in
a role as `\c`. This prevents template injection and ensures every turn can be parsed back.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.batches import map_tasks

TURN_START, AFTER_ROLE, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
# Split each example into one row per range of this many turn numbers to avoid oversized rows.
TURNS_PER_PART = 1024

_TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", r"\c"))


def build_prefix_target_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build examples from `turns`, which has `conv_id`, `turn` (a number), `role` and `text`.

    Returns `conv_id`, `example` (zero-based), `n_examples`, `part`, `text`, and the loss mask as
    the code point range `[loss_start, loss_end)` of `text`. Concatenate an example's parts in
    order to get its full text; most have only part 0. With `keep_unanswered`, a conversation that
    doesn't end in a reply gets a final example with all its turns and an empty mask.

    A null role or text is treated as empty, and null turn numbers sort last. Ties are broken by
    role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` are
    dropped and other columns are ignored. Text is never truncated.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn) DIV {turns_per_part}, {2**63 - 1}) AS turn_range",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    parts = _parts(turns).join(
        _plan_examples(turns, keep_unanswered), ["conv_id", "turn_range"]
    )
    reply = F.get("replies", F.expr("int(example - first_example)"))
    return (
        parts.filter("first_example < n_examples")
        .withColumn(
            "example", F.expr("explode(sequence(first_example, n_examples - 1))")
        )
        .select(
            "conv_id",
            "example",
            "n_examples",
            "part",
            F.coalesce(F.left("text", reply["end"] + len(TURN_END)), "text").alias(
                "text"
            ),
            F.zeroifnull(reply["start"]).alias("loss_start"),
            F.zeroifnull(reply["end"]).alias("loss_end"),
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted `text` into an array of turns, each with its unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), AFTER_ROLE, 2)
        return F.struct(
            _unescape(fields[0]).alias("role"), _unescape(fields[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def trained_text() -> Column:
    """Return the unescaped text in the loss mask of a `build_prefix_target_examples` row."""
    return _unescape(F.expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    Returns `conv_id`; `n_turns` and `turns_sha256` (over each turn's role and text, both
    newline-terminated) from the last example; `loss_chars` and `loss_sha256` over all target text
    in order; and the total `formatted_chars` of all examples. Digests are updated row by row.
    """
    turns = parse_turns(F.expr("if(example = n_examples - 1, text, '')"))
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parsed_df = examples.select(
        "conv_id",
        "example",
        "part",
        F.size(turns).alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("text"),
        trained_text().cast("binary").alias("trained"),
        F.length(trained_text()).alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
    )
    return map_tasks(
        parsed_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "example", "part"
        ),
        lambda batches: (
            list(zip(*rows)) for rows in batched(_compute_digests(batches), 1000)
        ),
        f"""conv_id {examples.schema["conv_id"].dataType.simpleString()},
            n_turns bigint, turns_sha256 string,
            loss_chars bigint, loss_sha256 string, formatted_chars bigint""",
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = total_chars = 0
        for part in parts:
            turns_hash.update(part["text"])
            loss_hash.update(part["trained"])
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            total_chars += part["formatted_chars"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars


def _escape(col_name: str, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(
        lambda t, pair: F.replace(t, *map(F.lit, pair)), escapes, F.col(col_name)
    )


def _unescape(text: Column) -> Column:
    return reduce(
        lambda t, pair: F.replace(t, *map(F.lit, pair[::-1])), _ROLE_ESCAPES[::-1], text
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Build the formatted `text` and `replies` spans for each conversation and `turn_range`."""
    body = _escape("text", _TEXT_ESCAPES)
    header = F.concat(
        F.lit(TURN_START), _escape("role", _ROLE_ESCAPES), F.lit(AFTER_ROLE)
    )
    window = (
        Window.partitionBy("conv_id", "turn_range")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_reply = F.col("role") == TRAINED_ROLE
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    return (
        turns.withColumn("formatted", F.concat(header, body, F.lit(TURN_END)))
        .withColumn(
            "end", F.sum(F.length("formatted")).over(window).cast("int") - len(TURN_END)
        )
        .groupBy("conv_id", "turn_range")
        .agg(
            F.expr(
                "concat_ws('', sort_array(collect_list((end, formatted))).formatted) AS text"
            ),
            F.sort_array(F.collect_list(F.when(is_reply, span))).alias("replies"),
        )
    )


def _plan_examples(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Assign part and example indices without reading the `text` column."""
    is_reply = F.col("role") == TRAINED_ROLE
    parts = turns.groupBy("conv_id", "turn_range").agg(
        F.count_if(is_reply).alias("n_replies"),
        F.max_by(is_reply, F.struct("turn", "role")).alias("is_answered"),
    )
    window = Window.partitionBy("conv_id").orderBy("turn_range")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_extra_example = ~F.last("is_answered").over(full_window) & F.lit(
        keep_unanswered
    )
    return parts.select(
        "conv_id",
        "turn_range",
        (F.row_number().over(window) - 1).alias("part"),
        (F.sum("n_replies").over(window) - F.col("n_replies")).alias("first_example"),
        (F.sum("n_replies").over(full_window) + has_extra_example.cast("int")).alias(
            "n_examples"
        ),
    )
