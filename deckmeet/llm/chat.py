"""Format conversations for training and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into a block. With the default template, a conversation looks like::

    <s>[INST]user[/INST]Hi[SEP]Anyone there?</s>[INST]assistant[/INST]Hello</s>

A control string inside a role or text is escaped by inserting a backslash after its first character, or one extra
backslash if there are already some there. This prevents text from injecting a turn and leaves all other text unchanged.
"""

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from deckmeet.functions import exprs, let, evaluate_once
from deckmeet.llm.columns import literal, prefix_sums
from deckmeet.operators.ordering import number_rows, with_preceding_aggregates
from deckmeet.sources.scratch import materialize, materialize_with_metrics

PART_BYTES = 1 << 20
# Per-turn overhead counted towards a part's size, in addition to the role and text.
TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: before a conversation, around a block's role, between merged turns, and after a block."""

    begin: str = "<s>"
    before_role: str = "[INST]"
    after_role: str = "[/INST]"
    separator: str = "[SEP]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        suffix_chars = "".join(control[1:] for control in controls)
        if any(
            control.startswith(other) or control[0] in suffix_chars
            for control, other in permutations(controls, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    def escape(self, text: str) -> str:
        """SQL for a text with no control string left in it."""
        return rf"regexp_replace({text}, {self._after_first_character('')}, r'\\')"

    def unescape(self, text: str) -> str:
        """Return SQL that reverses ``escape``."""
        return f"regexp_replace({text}, {self._after_first_character(r'\\')}, '')"

    def _after_first_character(self, pattern: str) -> str:
        alternatives = (
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in astuple(self)
        )
        return literal("|".join(alternatives))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per ``conv_id`` and ``part``, with parts numbered from 0 and the final one flagged ``is_last``.
    Concatenating their ``formatted`` texts in order gives the full conversation. A new part starts each time the
    cumulative turn size reaches another ``part_bytes``, so most conversations have one part, and no row collects more
    than that size plus one turn. ``open_role`` is the current role if a part starts mid-block, and null otherwise.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in UTF-8 bytes within the part, of each text from
    ``trained_role``. With ``train_on_end``, a span also covers the control string that follows it.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. A row with a null ``conv_id`` is its own conversation. Texts are never truncated, and
    empty input returns no rows.
    """
    begin, before_role, after_role, separator, end = map(literal, astuple(template))
    begin = f"if(part > 0, '', {begin})"
    block_starts = "filter(sequence(0, size(said) - 1), at -> at = 0 OR said[at].role != said[at - 1].role)"
    block_texts = (
        "slice(said, first + 1, nvl(get(starts, place + 1), size(said)) - first).text"
    )
    blocks = f"transform(starts, (first, place) -> named_struct('role', said[first].role, 'texts', {block_texts}))"
    blocks = let("said", "sort_array(turns)", let("starts", block_starts, blocks))
    opens_block = "at = 0 AND NOT (place = 0 AND block.role <=> role_before)"
    block_continues = "at + 1 < size(block.texts) OR (place + 1 = size(blocks) AND block.role <=> role_after)"
    delimited_turns = f"""flatten(transform(blocks, (block, place) -> transform(block.texts, (text, at) -> named_struct(
        'opening', if({opens_block}, concat({before_role}, {template.escape("block.role")}, {after_role}), ''),
        'text', {template.escape("text")},
        'closing', if({block_continues}, {separator}, {end}),
        'trained', block.role = {literal(trained_role)}))))"""
    rendered_turns = (
        "transform(framed, own -> concat(own.opening, own.text, own.closing))"
    )
    end_offsets = let(
        "sizes",
        f"transform({rendered_turns}, own -> bigint(octet_length(own)))",
        prefix_sums("sizes"),
    )
    loss_span = f"""named_struct(
        'start', octet_length({begin}) + stop - octet_length(own.text) - octet_length(own.closing),
        'length', bigint(octet_length(own.text) + if({train_on_end}, octet_length(own.closing), 0)))"""
    return (
        _collect_turns(turns_df, part_bytes)
        .selectExpr(
            "* EXCEPT (turns)",
            evaluate_once(f"{let('blocks', blocks, delimited_turns)} AS framed"),
        )
        .selectExpr(
            "conv_id",
            "part",
            "role_after IS NULL AS is_last",
            f"concat_ws('', {begin}, {rendered_turns}) AS formatted",
            f"array_compact(zip_with(framed, {end_offsets}, (own, stop) -> if(own.trained, {loss_span}, NULL))) AS loss_spans",
            "if(framed[0].opening = '', role_before, NULL) AS open_role",
        )
    )


def parse_turns(
    formatted: str, template: ChatTemplate = ChatTemplate(), open_role: str = "NULL"
) -> str:
    """Return SQL that parses a formatted conversation into an array of (``role``, ``text``) structs.

    To parse a single part of a conversation, pass a SQL expression for its ``open_role``.
    """

    def split_sql(text: str, control: str) -> str:
        return f"split({text}, {literal(re.escape(control))})"

    role = template.unescape(
        f"substring_index(halves[0], {literal(template.before_role)}, -1)"
    )
    turn = f"named_struct('role', {role}, 'text', {template.unescape('said')})"
    turns = f"transform({split_sql('halves[1]', template.separator)}, said -> {turn})"
    header = f"concat({literal(template.before_role)}, {template.escape(open_role)}, {literal(template.after_role)})"
    # Strip a trailing separator, since it introduces a turn in the next part.
    trailing_separator = literal(rf"{re.escape(template.separator)}\z")
    standalone_text = f"regexp_replace(concat(nvl({header}, ''), {formatted}), {trailing_separator}, '')"
    blocks = f"array_remove({split_sql(standalone_text, template.end)}, '')"
    return f"flatten(transform({blocks}, block -> {let('halves', split_sql('block', template.after_role), turns)}))"


def extract_loss_span_texts(
    formatted: str, spans: str, template: ChatTemplate = ChatTemplate()
) -> str:
    """Return SQL for the array of unescaped texts covered by the loss spans."""
    text = template.unescape(
        "string(substring(encoded, int(span.start) + 1, int(span.length)))"
    )
    return let("encoded", f"binary({formatted})", f"transform({spans}, span -> {text})")


def _collect_turns(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the ``turns`` of each part, with the roles of the preceding and following turns, if any."""
    turn_struct = "struct(turn IS NULL AS last, turn, nvl(role, '') AS role, nvl(text, '') AS text) AS turn"
    turn_size = f"least(octet_length(turn.role) + octet_length(turn.text) + {TURN_BYTES}L, {part_bytes})"
    boundary_cols = ("role_before", "role_after")
    prepared_df = turns_df.selectExpr(
        "conv_id",
        turn_struct,
        "0L AS part",
        *(f"string(NULL) AS {name}" for name in boundary_cols),
    )
    null_id_df = prepared_df.filter("conv_id IS NULL")
    prepared_df = prepared_df.filter("conv_id IS NOT NULL")
    # Conversations that fit in one part need no ranking: all their turns are in part 0 regardless of order.
    sizes_df = prepared_df.groupBy("conv_id").agg(*exprs(f"sum({turn_size}) AS size"))
    oversized_df, metrics = materialize_with_metrics(
        sizes_df.filter(f"size > {part_bytes}"), "count(*) AS conversations"
    )
    if metrics.conversations:
        # The unique row ID lets range partitioning split even a run of identical turns.
        oversized_turns_df = prepared_df.join(oversized_df, "conv_id", "semi")
        oversized_turns_df = materialize(
            oversized_turns_df.selectExpr(
                "conv_id", "turn", "monotonically_increasing_id() AS copy"
            )
        )
        ranked_df = with_preceding_aggregates(
            number_rows(oversized_turns_df, "conv_id", "turn", "copy"),
            ["conv_id"],
            passed=("sum", turn_size),
        )
        split_df = _with_boundary_roles(
            ranked_df.selectExpr("*", f"passed div {part_bytes} AS part")
        )
        prepared_df = prepared_df.join(oversized_df, "conv_id", "anti").unionByName(
            split_df
        )
    agg_exprs = exprs(
        "collect_list(turn) AS turns",
        *(f"max({name}) AS {name}" for name in boundary_cols),
    )
    collected_df = (
        prepared_df.groupBy("conv_id", "part").agg(*agg_exprs).filter("size(turns) > 0")
    )
    return collected_df.union(
        null_id_df.selectExpr("conv_id", "part", "array(turn)", *boundary_cols)
    )


def _with_boundary_roles(turns_df: DataFrame) -> DataFrame:
    """Add null-turn rows that pass each part's last role to the next part and its first role to the previous part."""
    role_aggs = exprs(
        "min_by(turn.role, position) AS opening",
        "max_by(turn.role, position) AS closing",
    )
    stack_expr = "stack(2, part + 1, closing, NULL, part - 1, NULL, opening) AS (part, role_before, role_after)"
    boundary_df = (
        turns_df.groupBy("conv_id", "part")
        .agg(*role_aggs)
        .selectExpr("conv_id", stack_expr)
    )
    return turns_df.select("conv_id", "turn", "part").unionByName(
        boundary_df, allowMissingColumns=True
    )
