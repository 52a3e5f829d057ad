"""Format conversation turns as training transcripts with a loss mask, and parse transcripts back into turns.

Uses native Spark expressions: turns are collected and sorted as structs, consecutive turns with the same role are
merged by an array aggregation, and the messages are concatenated. Only digests of split conversations need Python.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    isnull,
    lit,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from gaugehouse.llm.permutation import integer_divide
from gaugehouse.llm.texts import Columns, iter_chunks, map_batches
from gaugehouse.operators.ordered import number_rows
from gaugehouse.operators.skew import broadcast_if_small, join_null_safe
from gaugehouse.workspace import stage

TURNS_PER_SEGMENT = 1_024

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_messages long"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as ``opening``, its role, ``role_end``, its texts joined by ``separator``, and ``closing``.

    In roles and texts, ``&`` is escaped as ``&amp;`` and the first character of a control string as a numeric
    reference such as ``&#60;``. A control string cannot form across a text boundary, because a character that starts
    a control string may not appear at a later position in any of them.
    """

    opening: str
    role_end: str
    separator: str
    closing: str

    def __post_init__(self) -> None:
        controls = astuple(self)
        if any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError("no control string may be empty or begin another")
        invalid_start_chars = (
            "".join(control[1:] for control in controls) + "&amp;#0123456789"
        )
        if any(
            control[0] in invalid_start_chars or "&" in control for control in controls
        ):
            raise ValueError(
                "a control string must have no & and begin with a symbol that only begins control strings"
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._escapes(), text
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair[::-1])),
            self._escapes()[::-1],
            text,
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *(
                (control, f"&#{ord(control[0])};{control[1:]}")
                for control in astuple(self)
            ),
        ]


INSTRUCT = ChatTemplate(
    opening="[INST]", role_end="[/INST]", separator="<sep>", closing="</s>"
)
CHATML = ChatTemplate(
    opening="<|im_start|>",
    role_end="<|im_sep|>",
    separator="<|im_next|>",
    closing="<|im_end|>",
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as one row per conversation, or per ``segment`` of a very long one.

    Each row has the ``transcript``, the number of messages that start in it (``n_messages``), and ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each text whose role is in ``trained_roles``.

    No task collects more than ``turns_per_segment`` rows per group, regardless of turn numbering. Longer conversations
    are split and flagged as ``divided``; their segments concatenate to exactly the unsplit transcript. If a segment
    starts mid-message, ``open_role`` holds that message's role.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    content_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long"),
        *content_columns,
    )
    turn_counts = normalized.groupBy("conv_id").count()
    long_conv_ids = stage(
        turn_counts.filter(col("count") > turns_per_segment).drop("count"),
        "long-conversations",
    )
    if n_long := long_conv_ids.count():
        short_convs, long_convs = (
            join_null_safe(
                normalized, broadcast_if_small(long_conv_ids, n_long), ["conv_id"], how
            )
            for how in ("anti", "semi")
        )
        segments = _group_as_single_segments(short_convs).unionByName(
            _split_into_segments(long_convs, n_long, turns_per_segment)
        )
    else:
        segments = _group_as_single_segments(normalized)

    merged = segments.withColumn(
        "messages", _merge_consecutive_turns(col("turns"), template)
    )
    with_parts = merged.withColumn(
        "texts", _build_text_parts(col("messages"), template, trained_roles)
    )
    return with_parts.select(
        "conv_id",
        "segment",
        "divided",
        "open_role",
        (F.size("messages") - col("open_role").isNotNull().cast("int")).alias(
            "n_messages"
        ),
        array_join(transform("texts", _render_text_part), "").alias("transcript"),
        _compute_loss_spans(col("texts")).alias("loss_spans"),
    )


def parse_turns(
    transcript: Column,
    template: ChatTemplate = INSTRUCT,
    open_role: Column | None = None,
) -> Column:
    """Parse a transcript into the ``role`` and ``text`` of each original turn, in order, splitting merged turns.

    To parse a single segment of a split conversation, pass its ``open_role``.
    """
    if open_role is not None:
        with_header = concat(
            _render_header(open_role, template),
            substr(transcript, lit(len(template.separator) + 1)),
        )
        transcript = when(open_role.isNull(), transcript).otherwise(with_header)

    def split_on(text: Column, delimiter: str) -> Column:
        return split(text, re.escape(delimiter), -1)

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(
            substr(header_and_body[0], lit(len(template.opening) + 1))
        ).alias("role")
        texts = split_on(header_and_body[1], template.separator)
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    messages = F.filter(
        split_on(transcript, template.closing), lambda message: message != ""
    )
    return flatten(
        transform(
            transform(messages, lambda message: split_on(message, template.role_end)),
            parse_message,
        )
    )


def extract_loss_texts(
    transcript: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: template.unescape(
            substr(transcript, span["start"] + 1, span["length"])
        ),
    )


def compute_transcript_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute audit digests from the formatted transcripts and spans alone, returning one row per conversation.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` characters in the loss mask. Spark's SHA-256 needs the whole value at once, so segments
    of split conversations are streamed in order through an incremental hash. Other conversations are not reshuffled.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    transcript = col("transcript")
    segments = formatted.withColumn(
        "parsed", parse_turns(transcript, template, col("open_role"))
    ).select(
        "conv_id",
        "segment",
        "divided",
        array_join(transform("parsed", serialize_turn), "").alias("turns"),
        array_join(
            extract_loss_texts(transcript, col("loss_spans"), template), ""
        ).alias("loss"),
        F.size("parsed").cast("long").alias("n_turns"),
        F.length(transcript).cast("long").alias("formatted_chars"),
        col("n_messages").cast("long"),
    )
    unsplit_digests = segments.filter(~col("divided")).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
    if formatted.filter("divided").isEmpty():
        return unsplit_digests
    digest_inputs = {
        "loss_chars": F.length("loss"),
        **{name: col(name).cast("binary") for name in ("turns", "loss")},
    }
    split_segments = segments.filter("divided").withColumns(digest_inputs)
    sorted_segments = split_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = (
        f"{formatted.select('conv_id').schema.toNullable().toDDL()}, {_DIGESTS_SCHEMA}"
    )
    return unsplit_digests.unionByName(
        map_batches(sorted_segments, _iter_digests, schema)
    )


def _iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for chunk in iter_chunks(batches, "turns") for row in chunk.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        hashers = {name: hashlib.sha256() for name in ("turns", "loss")}
        sums = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_messages"), 0
        )
        for segment in segments:
            for name, hasher in hashers.items():
                hasher.update(segment[name])
            for name in sums:
                sums[name] += segment[name]
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield {
            name: [value]
            for name, value in {"conv_id": conv_id, **sums, **digests}.items()
        }


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")


def _group_as_single_segments(turns: DataFrame) -> DataFrame:
    """Group each conversation's turns into a single segment."""
    segment_defaults = {
        "segment": lit(0).cast("long"),
        "divided": lit(False),
        "open_role": lit(None).cast("string"),
        "stays_open": lit(False),
    }
    return (
        turns.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .withColumns(segment_defaults)
    )


def _split_into_segments(
    turns: DataFrame, n_conversations: int, size: int
) -> DataFrame:
    """Split into segments of ``size`` turns. ``open_role`` and ``stays_open`` mark messages that span segments."""
    numbered = number_rows(turns, ["conv_id", *_TURN_ORDER], "number")
    keys = ["conv_id", "segment"]
    conv_offsets = broadcast_if_small(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first")), n_conversations
    )
    position = col("number") - col("first")
    segment = col("segment")
    segmented = join_null_safe(numbered, conv_offsets, ["conv_id"]).withColumn(
        "segment", integer_divide(position, size)
    )

    prev_roles = (
        segmented.filter(position % size == size - 1)
        .select("conv_id", segment + 1, "role")
        .toDF(*keys, "role_before")
    )
    next_roles = (
        segmented.filter(position % size == 0)
        .select("conv_id", segment - 1, "role")
        .toDF(*keys, "role_after")
    )
    collected = join_null_safe(
        segmented.groupBy(keys).agg(_collect_sorted_turns()), prev_roles, keys, "left"
    )
    first_role, last_role = (element_at("turns", index)["role"] for index in (1, -1))
    return join_null_safe(collected, next_roles, keys, "left").select(
        *keys,
        "turns",
        lit(True).alias("divided"),
        when(first_role == col("role_before"), first_role).alias("open_role"),
        last_role.eqNullSafe(col("role_after")).alias("stays_open"),
    )


def _render_header(role: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), template.escape(role), lit(template.role_end))


def _merge_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive turns with the same role into messages, each holding the role and its escaped texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(prev_texts: Column) -> Column:
            texts = array_append(prev_texts, template.escape(turn["text"]))
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last = try_element_at(messages, lit(-1))
        merged = concat(
            F.slice(messages, 1, F.size(messages) - 1), build_message(last["texts"])
        )
        appended = concat(messages, build_message(array().cast("array<string>")))
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), append_turn)


def _build_text_parts(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Every ``text`` of a segment with the control strings ``before`` and ``after`` it, and if it is ``trained`` on."""

    def build_message_parts(message: Column, message_index: Column) -> Column:
        starts_in_segment = (message_index > 0) | col("open_role").isNull()
        ends_in_segment = (message_index < F.size(messages) - 1) | ~col("stays_open")

        def build_part(text: Column, text_index: Column) -> Column:
            is_first = starts_in_segment & (text_index == 0)
            is_last = ends_in_segment & (text_index == F.size(message["texts"]) - 1)
            return struct(
                when(is_first, _render_header(message["role"], template))
                .otherwise(template.separator)
                .alias("before"),
                text.alias("text"),
                when(is_last, template.closing).otherwise("").alias("after"),
                message["role"].isin(list(trained_roles)).alias("trained"),
            )

        return transform(message["texts"], build_part)

    return flatten(transform(messages, build_message_parts))


def _render_text_part(text: Column) -> Column:
    return concat(text["before"], text["text"], text["after"])


def _compute_loss_spans(texts: Column) -> Column:
    """Walks over the texts, adding up their lengths and those of the control strings before and after each."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, text: Column) -> Column:
        start = acc["position"] + F.length(text["before"])
        length = F.length(text["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(text["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(start + length + F.length(text["after"]), spans)

    return aggregate(
        texts,
        make_state(lit(0), array().cast(_SPANS_SCHEMA)),
        update_state,
        lambda acc: acc["spans"],
    )
