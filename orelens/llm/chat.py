"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Many services log a full snapshot of the conversation after every exchange. To detect these, each
turn gets a rolling 128-bit prefix hash. A conversation whose final hash matches a non-final hash of
another is a snapshot, and an anti-join removes it before rendering. Deduplication uses only the
hashes, so the text is shuffled just once, when conversations are assembled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelens.operators.ordered import (
    CumulativeColumn,
    Scan,
    group_sum,
    apply_per_group,
    row_position,
    running_sum,
)
from orelens.scratch import materialize_to_parquet

_CONVERSATION_KEY = ["conv_id"]
_HASH_COLUMNS = ("high", "low")
_ORDER_COLUMNS = ["turn", *_HASH_COLUMNS]
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML turn format: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unnamed_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Render each maximal conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns`` (per part), ``n_copies``, ``text`` and
    ``trained_spans``: the ``start`` and exclusive ``end`` code point offsets of each reply,
    including its end token. Each conversation yields one row (part 0) unless it has more than
    ``turns_per_part`` turns, in which case concatenating the parts in order gives the full text.

    Null text renders as an empty string and a null role as ``template.unnamed_role``. Special
    tokens inside a turn are escaped with a zero-width space to prevent turn injection. See
    ``maximal_conversations`` for other edge cases.
    """
    role = _escape_special_tokens(
        F.coalesce("role", F.lit(template.unnamed_role)), template
    )
    turn_struct = F.struct(
        "position",
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat_ws(
            "", _escape_special_tokens(F.col("text"), template), F.lit(template.end)
        ).alias("body"),
        F.col("role").eqNullSafe(template.trained_role).alias("trained"),
    )
    part = F.expr(f"(position - 1) DIV {turns_per_part}").alias("part")
    parts = maximal_conversations(turns).groupBy("conv_id", part, "n_copies")
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return parts.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("turns")).alias("trained_spans"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the turns of conversations that are not a prefix of a longer one.

    Adds ``position`` and ``n_copies``. Conversations are compared by their ordered roles and texts,
    regardless of turn numbering. Among duplicates, the one with the smallest id is kept and
    ``n_copies`` holds the total count.

    Duplicate rows count once. Null turn numbers sort first, and ties are broken by the hash of role
    and text. Roles and texts use null-safe equality. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input yields empty output.
    """
    content_cols = F.isnull("role"), "role", F.isnull("text"), "text"
    rows = (
        turns.selectExpr(
            "conv_id", "turn", "string(role) AS role", "string(text) AS text"
        )
        .dropna(subset="conv_id")
        .withColumns(
            {name: F.xxhash64(F.lit(name), *content_cols) for name in _HASH_COLUMNS}
        )
    )
    hashes = rows.drop("role", "text")
    prefixes = materialize_to_parquet(
        apply_per_group(hashes, _CONVERSATION_KEY, _add_prefix_hashes)
    )
    proper_prefixes = prefixes.filter("NOT is_last").select("prefix").distinct()
    maximal = materialize_to_parquet(
        prefixes.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(proper_prefixes, "prefix", "anti")
        .drop("prefix")
    )
    rows_with_markers = rows.unionByName(maximal, allowMissingColumns=True)
    return apply_per_group(
        rows_with_markers, _CONVERSATION_KEY, _filter_marked_conversations
    )


def _add_prefix_hashes(hashes: DataFrame, scan: Scan) -> DataFrame:
    """Compute a running XOR of position-salted hashes: order-sensitive, yet mergeable by slice."""
    count_cols = {"position": row_position(), "length": group_sum(F.lit(1))}
    numbered = scan(hashes.distinct(), _CONVERSATION_KEY, _ORDER_COLUMNS, **count_cols)
    prefix_cols = {
        f"{name}_so_far": CumulativeColumn(
            F.bit_xor, _xor_skipping_null, F.xxhash64("position", name)
        )
        for name in _HASH_COLUMNS
    }
    return scan(numbered, _CONVERSATION_KEY, ["position"], **prefix_cols).select(
        "conv_id",
        F.struct(*prefix_cols).alias("prefix"),
        F.expr("position = length AS is_last"),
    )


def _filter_marked_conversations(rows: DataFrame, scan: Scan) -> DataFrame:
    """Keep conversations that have a marker row with ``copies``. This avoids joining the text."""
    is_turn = F.isnull("copies")
    count_cols = {
        "position": running_sum(is_turn.cast("int")),
        "n_copies": group_sum("copies"),
    }
    numbered = scan(rows.distinct(), _CONVERSATION_KEY, _ORDER_COLUMNS, **count_cols)
    return numbered.filter(is_turn & F.isnotnull("n_copies")).drop(
        "copies", *_HASH_COLUMNS
    )


def _xor_skipping_null(carried: Column, own: Column) -> Column:
    return F.coalesce(carried.bitwiseXOR(own), own)


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.start, template.end):
        text = F.replace(
            text, F.lit(token), F.lit(token[:1] + _ZERO_WIDTH_SPACE + token[1:])
        )
    return text


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        spans = acc["spans"]
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn["trained"], F.concat(spans, F.array(span))).otherwise(spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, add_turn)["spans"]
