"""Format conversations for training, with a loss mask and round-trip validation.

Turns are shuffled once and stream through the tasks in order, so no conversation has to fit in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.llm.chat_template import ChatTemplate, Turn
from cartlens.sources.storage import materialize

_BATCH_CHARS = 4 << 20
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for rendering conversations as training text.

    Attributes:
        loss_roles: the roles whose texts the loss mask covers.
        section_turns: size of the turn-number range in each section. Sections can be formatted by separate tasks.
        part_chars: total role and text length at which a section rolls over to a new part.
    """

    template: ChatTemplate = ChatTemplate()
    loss_roles: tuple[str, ...] = ("assistant",)
    section_turns: int = 10_000
    part_chars: int = 4 << 20

    def section(self) -> Column:
        """Return a column expression for each turn's section index."""
        return floor(col("turn") / self.section_turns)


def format_conversations(
    turns: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping content that would not round-trip.

    Returns ``conv_id``, ``section``, ``part``, the formatted ``text``, its ``loss_mask`` as code point spans, and
    ``formatted_chars``. Each conversation produces one row unless it is very long or has null turn numbers; in that
    case, order its rows by section (nulls last) and part to reassemble it.

    A null role or text is treated as empty. Turns are ordered by number (nulls last), then by role and text; duplicates
    are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored; empty input yields no rows.
    """

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_render_parts(_rows(batches), config), _PART_SCHEMA)

    return (
        turns.select(
            col("conv_id").cast("long").alias("conv_id"),
            config.section().alias("section"),
            "turn",
            *(
                make_valid_utf8(coalesce(name, lit(""))).alias(name)
                for name in ("role", "text")
            ),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        .mapInArrow(render_partition, from_arrow_schema(_PART_SCHEMA))
    )


def compute_conversation_digests(
    turns: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Format each conversation, parse the output and compute its counts and checksums.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256`` over the newline-terminated roles and texts; ``loss_chars``
    and ``loss_sha256`` of the unescaped text covered by the loss mask; and ``formatted_chars``.
    """

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _compute_digest(conv_id, parts, config.template)
                for conv_id, parts in conversations
            ),
            _DIGEST_SCHEMA,
        )

    # Hashing needs each conversation in order. Only multi-section conversations require a second shuffle for that.
    sections = turns.select(
        col("conv_id").alias("divided"), config.section()
    ).distinct()
    multi_section_ids = materialize(
        sections.groupBy("divided").count().where(col("count") > 1).select("divided")
    )
    turns = turns.select("conv_id", "turn", "role", "text")
    join_cond = col("conv_id").eqNullSafe(col("divided"))
    single_section = format_conversations(
        turns.join(multi_section_ids, join_cond, "left_anti"), config
    )
    multi_section = (
        format_conversations(
            turns.join(multi_section_ids, join_cond, "left_semi"), config
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
    )
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return single_section.mapInArrow(digest_partition, schema).unionByName(
        multi_section.mapInArrow(digest_partition, schema)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += row["formatted_chars"]
        if char_count >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, char_count = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _render_parts(rows: Iterable[dict], config: ChatFormat) -> Iterator[dict]:
    for (conv_id, section), section_rows in groupby(
        rows, itemgetter("conv_id", "section")
    ):
        for part, turns in enumerate(
            _split_into_parts(section_rows, config.part_chars)
        ):
            text, spans = config.template.render(turns)
            loss_mask = [
                span
                for span, turn in zip(spans, turns)
                if turn.role in config.loss_roles
            ]
            yield dict(
                zip(
                    _PART_SCHEMA.names,
                    (conv_id, section, part, text, loss_mask, len(text)),
                )
            )


def _split_into_parts(rows: Iterable[dict], part_chars: int) -> Iterator[list[Turn]]:
    turns, char_count = [], 0
    for row in rows:
        if turns and char_count >= part_chars:
            yield turns
            turns, char_count = [], 0
        turns.append(Turn(row["role"], row["text"]))
        char_count += len(row["role"]) + len(row["text"]) + 1
    yield turns


def _compute_digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_mask"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
