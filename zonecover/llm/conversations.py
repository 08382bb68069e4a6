"""Repair conversation structure with minimum-cost edits.

Spark validates the rows and groups them into blocks. Python receives only one symbol per row and
computes the edits with Hirschberg's algorithm. Nearly every conversation fits in one block, so its
text is shuffled once. Longer conversations are numbered with a range sort. Each of their blocks is
reduced to a single step, and the shortest path through those steps determines every block's start
and end states. No task ever holds more than one block.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from zonecover.arrays import batch_rows, split_into_lists
from zonecover.llm import conversation_grammar as grammar
from zonecover.llm.conversation_grammar import Costs
from zonecover.llm.hirschberg import Transition, Step, as_one_step, cheapest_way
from zonecover.llm.workers import limit_arrow_batch_size
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.ordering import number_rows
from zonecover.storage.scratch import materialize

BLOCK_ROWS = 256

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITE_SPACE = " \t\n\v\f\r"
_STATE_FIELDS = {"source": pa.int32(), "target": pa.int32()}
_STEP_TYPE = pa.list_(
    pa.struct({**_STATE_FIELDS, "cost": pa.int64(), "label": pa.int32()})
)
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct(_STATE_FIELDS))
_EDIT_FIELDS = {
    "row": pa.int32(),
    "edit": pa.string(),
    "cost": pa.int64(),
    "given_role": pa.string(),
}
_EDITS_TYPE = pa.list_(pa.struct(_EDIT_FIELDS))


def repair_conversations(
    turns: DataFrame, costs: Costs = Costs(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per edit needed to repair the conversations in ``(conv_id, turn, role, text)``.

    ``edit`` is ``K`` (keep), ``R`` (reassign the role), ``D`` (delete) or ``I`` (insert an empty
    message). Each edit has a ``cost`` and a resulting ``repaired_role``, and ``place`` is its sort
    key. Ties between equal-cost repairs go to the lexicographically smallest edit sequence.

    A row's ``fault`` is the first match among ``blank``, ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows
    are always deleted. ``gap`` is the number of turns missing before the row, or null on 64-bit
    overflow. ``illegal`` flags an invalid transition from the previous role.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row counts as a
    duplicate. Null roles and texts are treated as empty strings, and rows with a null ``conv_id``
    form one conversation. Texts may be any length, extra columns are ignored, empty input produces
    empty output, and ``block_rows`` does not affect which edits are chosen.
    """
    if block_rows < 2:
        raise ValueError("A block must have room for two rows")
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.struct("conv_id").alias("key"), "turn", *filled_cols)
    long_keys = broadcast_if_small(
        rows.groupBy("key").count().where(F.col("count") > block_rows)
    )

    short_rows = _with_neighbours(lookup(rows, long_keys, "key", "left_anti"))
    blocks = _with_initial_boundary_states(_group_into_blocks(short_rows, block_rows))
    if max_rows := long_keys.agg(F.max("count")).first()[0]:
        long_rows = _with_neighbours_distributed(lookup(rows, long_keys, "key"))
        long_blocks = materialize(_group_into_blocks(long_rows, block_rows))
        steps = long_blocks.select(
            "key", "block", _reduce_block_to_step(costs).alias("step")
        )
        boundary_states = _solve_boundary_states(
            steps, (max_rows - 1) // block_rows, block_rows
        )
        blocks = blocks.unionByName(long_blocks.join(boundary_states, ["key", "block"]))
    return _compute_edits(blocks, costs, block_rows)


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Apply ``edits`` and return ``(conv_id, turn, role, text)``, with turns renumbered from 0."""
    retained_rows = edits.where(F.col("edit") != grammar.DELETE).select(
        F.struct("conv_id").alias("key"),
        "place",
        F.col("repaired_role").alias("role"),
        "text",
    )
    turn = (F.col("position") - 1).alias("turn")
    return number_rows(retained_rows, ["key"], ["place"]).select(
        "key.conv_id", turn, "role", "text"
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Aggregate ``gaps``, faults, ``illegal`` role transitions and ``cost`` per conversation.

    Two more columns support verification: ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` hashes the repaired messages as ``role:text`` lines. The digest cannot be
    merged from partial results, so each conversation streams through a single task, with the batch
    size set session-wide by ``workers.limit_arrow_batch_size``. ``gaps`` is null on 64-bit overflow.
    """
    limit_arrow_batch_size(edits.sparkSession)
    metrics = {
        # Fewer than 2^64 turns can be missing, so a total that overflows is always negative.
        "gaps": F.coalesce("gap", F.lit(-(2**63))),
        **{fault: F.col("fault").eqNullSafe(fault) for fault in FAULTS},
        "illegal": F.col("illegal"),
        "cost": F.col("cost"),
    }
    metric_names = list(metrics)
    fields = [
        *(f"{name} long" for name in metric_names),
        "audit string",
        "repaired_sha256 string",
    ]
    schema = StructType(
        [edits.schema["conv_id"], *StructType.fromDDL(", ".join(fields))]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_summary(conv_id: object, chunks: Iterator[tuple]) -> dict:
        totals = 0
        audit = []
        digest = hashlib.sha256()
        has_content = False
        for _, sums, edit_codes, lines in chunks:
            totals = totals + sums
            audit.append(edit_codes)
            digest.update(lines if has_content else lines.removeprefix(b"\n"))
            has_content |= bool(lines)
        values = conv_id, *totals.tolist(), "".join(audit), digest.hexdigest()
        return dict(zip(arrow_schema.names, values))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_conversation(batch, metric_names)
        )
        summaries = (build_summary(*group) for group in groupby(chunks, itemgetter(0)))
        return batch_rows(summaries, arrow_schema, lambda row: len(row["audit"]))

    line = F.coalesce(
        F.concat(F.lit("\n"), "repaired_role", F.lit(":"), "text"), F.lit("")
    )
    edit_rows = edits.select(
        "conv_id",
        "place",
        "edit",
        line.cast("binary").alias("line"),
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )
    sorted_rows = edit_rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    gaps = F.when(F.col("gaps") >= 0, F.col("gaps"))
    return sorted_rows.mapInArrow(summarize, schema).withColumn("gaps", gaps)


def _split_by_conversation(
    batch: pa.RecordBatch, metric_names: list[str]
) -> Iterator[tuple]:
    """Split a sorted batch into ``(conv_id, metric sums, edit codes, lines)`` per conversation."""
    runs = pc.run_end_encode(batch["conv_id"])
    offsets = np.append(0, runs.run_ends.to_numpy())
    sums = np.add.reduceat(
        np.stack([batch[name] for name in metric_names], axis=1), offsets[:-1]
    )
    edit_codes, lines = (
        pc.binary_join(
            split_into_lists(batch[name], np.diff(offsets)),
            pa.scalar("", batch[name].type),
        )
        for name in ("edit", "line")
    )
    return zip(runs.values.to_pylist(), sums, edit_codes.to_pylist(), lines.to_pylist())


def _with_neighbours(rows: DataFrame) -> DataFrame:
    """Add ``position``, ``is_last``, ``is_repeat`` and ``previous`` using window functions."""
    turn_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    duplicate_window = Window.partitionBy("key", "role", "text").orderBy("position")
    return rows.withColumns(
        {
            "position": F.row_number().over(turn_window),
            "is_last": F.lead("role").over(turn_window).isNull(),
            "previous": F.lag(F.struct("turn", "role")).over(turn_window),
        }
    ).withColumn("is_repeat", F.row_number().over(duplicate_window) > 1)


def _with_neighbours_distributed(rows: DataFrame) -> DataFrame:
    """Like ``_with_neighbours``, for conversations whose row ``count`` is too large for a window."""
    # A unique tiebreaker lets the range sort split a long run of identical rows across partitions.
    rows_with_id = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = number_rows(rows_with_id, ["key"], ["turn", "role", "text", "serial"])
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    position = F.col("position")
    dedup_keys = ["key", "role", "digest"]
    first_positions = numbered.groupBy(*dedup_keys).agg(F.min(position).alias("first"))
    previous_rows = numbered.select(
        "key",
        (position + 1).alias("position"),
        F.struct("turn", "role").alias("previous"),
    )
    context = (
        lookup(numbered.select(*dedup_keys, "position"), first_positions, dedup_keys)
        .join(previous_rows, ["key", "position"], "left")
        .select(
            "key",
            "position",
            "previous",
            (position > F.col("first")).alias("is_repeat"),
        )
    )
    is_last = position == F.col("count")
    return numbered.join(context, ["key", "position"]).withColumn("is_last", is_last)


def _group_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Collect sorted, validated ``rows`` and their symbols (``signs``) per ``key`` and ``block``."""
    last_character = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_character == "", BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~last_character.isin(*".!?"), TRUNCATED)
    )
    initial, previous_initial = (
        F.left(name, F.lit(1)) for name in ("role", "previous.role")
    )
    role_symbol = F.when(initial.isin(*grammar.INITIALS), initial).otherwise(
        grammar.OTHER_ROLE
    )
    symbol = (
        F.when(F.col("fault").isNull(), role_symbol)
        .when(F.col("fault") == TRUNCATED, F.translate(role_symbol, "suao", "SUAO"))
        .otherwise(grammar.UNUSABLE)
    )
    is_valid_transition = F.concat(previous_initial, initial).isin("su", "ua", "au")
    turn, previous_turn = (
        F.col(name).cast("long") for name in ("turn", "previous.turn")
    )
    gap = F.when(
        turn > previous_turn, F.try_subtract(turn - 1, previous_turn)
    ).otherwise(0)
    validated_row = F.struct(
        "position",
        "turn",
        "role",
        "text",
        "fault",
        gap.alias("gap"),
        (F.col("previous").isNotNull() & ~is_valid_transition).alias("illegal"),
        F.concat(symbol, F.when(F.col("is_last"), grammar.END).otherwise("")).alias(
            "signs"
        ),
    )
    return (
        rows.withColumn("fault", fault)
        .groupBy("key", F.floor((F.col("position") - 1) / block_rows).alias("block"))
        .agg(F.sort_array(F.collect_list(validated_row)).alias("rows"))
        .withColumn("signs", F.array_join("rows.signs", ""))
    )


def _with_initial_boundary_states(chains: DataFrame) -> DataFrame:
    return chains.withColumns({state: F.lit(grammar.START) for state in _STATE_FIELDS})


def _reduce_block_to_step(costs: Costs) -> Column:
    steps = grammar.build_steps_by_symbol(costs)

    @F.arrow_udf(from_arrow_type(_STEP_TYPE))
    def reduce_blocks(blocks: pa.Array) -> pa.Array:
        chains = (
            [steps[symbol] for symbol in symbols] for symbols in blocks.to_pylist()
        )
        return pa.array(map(as_one_step, chains), _STEP_TYPE)

    return reduce_blocks("signs")


def _solve_boundary_states(steps: DataFrame, last_block: int, fan_in: int) -> DataFrame:
    """Find the ``source`` and ``target`` states of each block's ``step`` on the shortest path.

    Conversations with more than ``fan_in`` blocks are solved recursively, in chains of ``fan_in``.
    """

    def decode_steps(chains: pa.Array) -> Iterator[list[Step]]:
        return (
            [[Transition(**edge) for edge in step] for step in chain.as_py()]
            for chain in chains
        )

    @F.arrow_udf(from_arrow_type(_STEP_TYPE))
    def reduce_chains(chains: pa.Array) -> pa.Array:
        return pa.array(map(as_one_step, decode_steps(chains)), _STEP_TYPE)

    @F.arrow_udf(from_arrow_type(_BOUNDARY_STATES_TYPE))
    def solve_chains(
        chains: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        paths = map(
            cheapest_way, decode_steps(chains), sources.to_pylist(), targets.to_pylist()
        )
        return pa.array(
            [[edge[:2] for edge in path] for path in paths], _BOUNDARY_STATES_TYPE
        )

    sorted_steps = F.sort_array(F.collect_list(F.struct("block", "step")))[
        "step"
    ].alias("steps")
    chains = steps.groupBy("key", F.floor(F.col("block") / fan_in).alias("chain")).agg(
        sorted_steps
    )
    chains = materialize(chains.withColumnRenamed("chain", "block"))
    if last_block < fan_in:
        chains = _with_initial_boundary_states(chains)
    else:
        reduced = chains.select("key", "block", reduce_chains("steps").alias("step"))
        chains = chains.join(
            _solve_boundary_states(reduced, last_block // fan_in, fan_in),
            ["key", "block"],
        )
    states = chains.select(
        "key", "block", F.posexplode(solve_chains("steps", *_STATE_FIELDS))
    )
    return states.select(
        "key", (F.col("block") * fan_in + F.col("pos")).alias("block"), "col.*"
    )


def _compute_edits(blocks: DataFrame, costs: Costs, block_rows: int) -> DataFrame:
    steps = grammar.build_steps_by_symbol(costs)

    def solve(symbols: str, source: int, target: int) -> list[tuple]:
        path = cheapest_way([steps[symbol] for symbol in symbols], source, target)
        return [
            (row_index, *edit)
            for row_index, (symbol, edge) in enumerate(zip(symbols, path))
            for edit in grammar.decode_edits(symbol, edge.source, edge.label, costs)
        ]

    @F.arrow_udf(from_arrow_type(_EDITS_TYPE))
    def solve_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Cache the results, since short conversations have few distinct symbol sequences.
        cached_solve = lru_cache(4096)(solve)
        for columns in batches:
            yield pa.array(
                map(cached_solve, *(column.to_pylist() for column in columns)),
                _EDITS_TYPE,
            )

    # Reserve positions for one insertion before each row and two at the end of the conversation.
    edit_position = F.col("block") * (2 * block_rows + 2) + F.col("pos")
    edits_with_rows = F.transform(
        "edits",
        lambda edit: edit.withField(
            "row", F.when(edit["edit"] != grammar.INSERT, F.get("rows", edit["row"]))
        ),
    )
    repaired_role = F.when(
        F.col("edit") != grammar.DELETE, F.coalesce("given_role", "row.role")
    )
    return (
        blocks.withColumn("edits", solve_blocks("signs", *_STATE_FIELDS))
        .select("key", "block", F.posexplode_outer(edits_with_rows))
        .select("key", edit_position.alias("place"), "col.*")
        .select(
            "key.conv_id",
            "place",
            "row.turn",
            "row.role",
            F.coalesce("row.text", F.lit("")).alias("text"),
            "row.fault",
            F.when(F.col("edit") == grammar.INSERT, 0)
            .otherwise(F.col("row.gap"))
            .alias("gap"),
            F.coalesce("row.illegal", F.lit(False)).alias("illegal"),
            "edit",
            "cost",
            repaired_role.alias("repaired_role"),
        )
    )
