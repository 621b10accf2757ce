"""Batch messages into transform requests by size and time window.

Within each one-minute window, messages are added to a batch in sequence order until the next one would
not fit, so each batch boundary depends on all earlier batches. The data is skewed, though: a bulk load
can put a third of all messages into one window, so no single task should scan a whole window. A
hierarchical parallel prefix scan over blocks is used instead.

The only state a block needs from earlier blocks is the start byte offset of the open batch. A *step* is
a transition on that state: if the offset is below ``due``, then ``batches`` more batches are opened, the
last at offset ``start``. Each message is one step. The up-sweep reduces a block to one step per message
that could open its first batch, and merges blocks the same way until one covers the window. The
down-sweep then propagates each block's incoming state to its parts.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.functions import transport
from awardlake.functions.times import truncate_to_minute
from awardlake.operators.groups import with_prefix_sums
from awardlake.sources.scratch import materialize_lookup_table, materialize

MAX_REQUEST_BYTES = 1024 * 1024

# Each task holds the message sizes (not the payloads) for about this many batches.
PARTS_PER_BLOCK = 32

_WINDOW_COLUMN = "window_start"
_BLOCK_KEYS = ["minute", "block"]
_SCAN_STATE_SCHEMA = (
    "minute BIGINT, part BIGINT, due BIGINT, open_start BIGINT, opened BIGINT"
)


def _oversized_window_message_sizes(messages: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``size`` of each distinct message in windows that exceed ``max_bytes``."""
    minute = F.timestamp_diff(
        "MINUTE", F.expr("TIMESTAMP_NTZ '1970-01-01'"), truncate_to_minute("arrived_at")
    )
    # An oversized message always gets its own batch, so capping its size does not affect the result.
    size = F.least(F.octet_length("payload"), F.lit(max_bytes + 1))
    sizes = messages.select(
        minute.alias("minute"), "sequence_number", size.alias("size")
    )
    sizes = materialize(sizes.distinct(), "sizes")
    oversized_windows = (
        sizes.groupBy("minute")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > max_bytes)
    )
    return sizes.join(
        materialize_lookup_table(oversized_windows, "crowded-minutes"), "minute", "semi"
    )


def _message_steps(sizes: DataFrame, max_bytes: int) -> DataFrame:
    offsets_df = with_prefix_sums(
        sizes, ["minute"], ["sequence_number"], {"start": F.col("size")}
    )
    return offsets_df.selectExpr(
        "minute",
        f"start DIV {max_bytes * PARTS_PER_BLOCK} AS block",
        "sequence_number AS part",
        "sequence_number",
        f"start + size - {max_bytes} AS due",
        "start",
        "1L AS batches",
    )


def _scan_batch_state(steps: DataFrame, max_bytes: int) -> DataFrame:
    """Compute the state before each message (``part``): ``open_start`` and the number of batches ``opened``."""

    def sort_and_link_steps(block: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        """Return the steps in sequence order and the index of each step's successor."""
        block = block.sort_values("sequence_number", ignore_index=True)
        next_part = block.part.searchsorted(block.part, "right")
        return block, np.maximum(
            block.due.searchsorted(block.start, "right"), next_part
        )

    def reduce_block(block: pd.DataFrame) -> pd.DataFrame:
        block, successors = sort_and_link_steps(block)
        entry_steps = block.iloc[: block.due.searchsorted(block.block_start[0]) + 1]
        last_step = entry_steps.index.to_numpy(copy=True)
        batch_counts = entry_steps.batches.to_numpy(copy=True)
        while (has_next := successors[last_step] < len(block)).any():
            last_step[has_next] = successors[last_step[has_next]]
            batch_counts[has_next] += block.batches.to_numpy()[last_step[has_next]]
        reduced = entry_steps.assign(
            start=block.start.to_numpy()[last_step],
            batches=batch_counts,
            part=entry_steps.block,
        )
        return reduced.drop(columns="block_start")

    def propagate_state(block: pd.DataFrame) -> pd.DataFrame:
        block, successors = sort_and_link_steps(block)
        path = [block.due.searchsorted(block.open_start[0], "right")]
        while path[-1] < len(block):
            path.append(successors[path[-1]])
        applied_steps = block.iloc[path[:-1]]
        parts = block.drop_duplicates("part")
        steps_before = applied_steps.part.searchsorted(parts.part)
        return parts[["minute", "part", "due"]].assign(
            open_start=np.append(block.open_start[0], applied_steps.start)[
                steps_before
            ],
            opened=np.append(block.opened[0], applied_steps.batches).cumsum()[
                steps_before
            ],
        )

    levels = [steps]
    block_bytes = max_bytes * PARTS_PER_BLOCK
    while not levels[-1].where("block > 0").isEmpty():
        blocks = (
            levels[-1]
            .withColumn("block_start", F.col("block") * block_bytes)
            .groupBy(_BLOCK_KEYS)
        )
        reduced_df = blocks.applyInPandas(reduce_block, steps.schema)
        levels.append(
            materialize(
                reduced_df.withColumn("block", F.expr(f"part DIV {PARTS_PER_BLOCK}")),
                "steps",
            )
        )
        block_bytes *= PARTS_PER_BLOCK

    # Initialize each window as if the previous batch had overflowed, so its first message opens a batch.
    top_level = levels.pop().withColumns(
        {"open_start": F.lit(-max_bytes - 1), "opened": F.lit(0)}
    )
    state_df = top_level.groupBy(_BLOCK_KEYS).applyInPandas(
        propagate_state, _SCAN_STATE_SCHEMA
    )
    for level in reversed(levels):
        block_states = state_df.select(
            "minute", F.col("part").alias("block"), "open_start", "opened"
        )
        state_df = (
            level.join(block_states, _BLOCK_KEYS)
            .groupBy(_BLOCK_KEYS)
            .applyInPandas(propagate_state, _SCAN_STATE_SCHEMA)
        )
    return state_df


def assign_overflow_batches(
    messages: DataFrame, max_bytes: int = MAX_REQUEST_BYTES
) -> DataFrame:
    """Return the ``batch_number`` of each ``sequence_number`` that is not in its window's first batch."""
    steps = materialize(
        _message_steps(_oversized_window_message_sizes(messages, max_bytes), max_bytes),
        "steps",
    )
    batch_numbers = _scan_batch_state(steps, max_bytes).selectExpr(
        "part AS sequence_number",
        "CAST(opened + IF(open_start < due, 1, 0) AS INT) AS batch_number",
    )
    return batch_numbers.where("batch_number > 1")


def build_requests(
    messages: DataFrame, max_bytes: int = MAX_REQUEST_BYTES
) -> DataFrame:
    """Build one transform request per batch, with batch metrics and the window end as its invocation time."""
    # Deduplicate on the join key so that both operations share one shuffle of the payloads.
    deduplicated_df = messages.dropDuplicates(["sequence_number"])
    batched_df = deduplicated_df.join(
        assign_overflow_batches(messages, max_bytes), "sequence_number", "left"
    ).withColumns(
        {
            _WINDOW_COLUMN: truncate_to_minute("arrived_at"),
            "batch_number": F.coalesce("batch_number", F.lit(1)),
        }
    )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("sequence_number", "arrived_at", "payload"))
    )
    batches = batched_df.groupBy(_WINDOW_COLUMN, "batch_number").agg(
        F.count("*").alias("message_count"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        sorted_messages.alias("messages"),
    )
    record_expr = (
        "struct(CAST(m.sequence_number AS STRING) AS record_id, m.arrived_at AS arrived_at, "
        f"{transport.encode_base64('m.payload')} AS data)"
    )
    return batches.withColumns(
        {
            "invocation_id": F.concat_ws(
                "#", F.col(_WINDOW_COLUMN).cast("string"), "batch_number"
            ),
            "invoked_at": F.expr(f"{_WINDOW_COLUMN} + INTERVAL 1 MINUTE"),
            "records": F.expr(f"transform(messages, m -> {record_expr})"),
        }
    ).drop("messages")
