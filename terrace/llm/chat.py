"""Format conversations as token ids with a loss mask.

Each conversation is rendered in full and encoded once, with byte offsets. Loss spans and tokens are
both sorted by offset, so a binary search finds the span that each token overlaps. Template markers
are special tokens, so no token crosses a text boundary and the mask is exact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from terrace.errors import TerraceError
from terrace.llm.byte_bpe import ByteBpe
from terrace.llm.frames import broadcast_if_small, let, text_or_empty, with_part_counts
from terrace.llm.kernels.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from terrace.llm.tasks import Columns, map_rows
from terrace.operators.joins import lookup
from terrace.operators.ordered import with_running_sum

PART_BYTES = 4 << 20

_KEY_SCHEMA = "conv_id long, part long, n_parts long"
_MARKER_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template that renders ``<s>[ROLE]user[/ROLE]Hello</s>[ROLE]assistant[/ROLE]Hi</s>``.

    The control tokens are the four markers plus the ``reserved`` strings used by other templates.
    Inside a role or text, a control token is escaped with a backslash after its first character, as
    in ``<\/s>``; an already escaped one gets an extra backslash. Nothing else changes, so escaping is
    reversible and text cannot inject a turn. The loss covers the text of turns in ``learned_roles``.
    """

    begin: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        control_tokens = self.markers + self.reserved
        forbidden_chars = {token[:1] for token in control_tokens} | {"\\"}
        for token in control_tokens:
            is_prefix = sum(other.startswith(token) for other in control_tokens) > 1
            if (
                len(token) < 2
                or token[0] == "\\"
                or is_prefix
                or forbidden_chars & set(token[1:])
            ):
                raise TerraceError(
                    f"the control {token!r} could be mistaken for another or for an escape"
                )

    @property
    def markers(self) -> tuple[str, ...]:
        """The control tokens emitted by this template."""
        return self.begin, self.role_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape every control token in ``text``."""
        return regexp_replace(text, self._openings(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, self._openings(r"\\+") + r"\\", "$1")

    def turns(self, rendered: Column) -> Column:
        """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(text: Column) -> Column:
            fields = split(
                substring_index(text, self.role_start, -1), re.escape(self.role_end)
            )
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return transform(
            array_remove(split(rendered, re.escape(self.turn_end)), ""), parse_turn
        )

    def _openings(self, backslashes: str) -> str:
        control_tokens = self.markers + self.reserved
        return f"({'|'.join(f'{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})' for token in control_tokens)})"


DEFAULT_TEMPLATE = ChatTemplate()


class ChatFormatter:
    """Applies a chat template and a ``.tiktoken`` tokenizer, with the template's markers as special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        template: ChatTemplate = DEFAULT_TEMPLATE,
    ):
        self._template = template
        self._codec = ByteBpe(spark, ranks_path, template.markers).codec

    def format(
        self,
        turns: DataFrame,
        learn_turn_end: bool = False,
        part_bytes: int = PART_BYTES,
    ) -> DataFrame:
        """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``text``, ``ids`` and ``loss_mask``.

        With ``learn_turn_end``, the loss also covers the end marker of each target turn. A conversation
        produces one row, with ``n_parts`` 1, unless it exceeds ``part_bytes``. It is then split between
        turn numbers so that no task holds all of it. Concatenating its rows in ``part`` order gives
        exactly the unsplit result.

        Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
        kept as repeated turns. A null role or text is treated as empty, and text is never truncated.
        Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
        produces empty output.
        """
        template = self._template
        turn_end_bytes = len(self._template.turn_end.encode())

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(template.role_start),
                template.escape(turn.role),
                lit(template.role_end),
            )
            body = concat(template.escape(turn.text), lit(template.turn_end))
            return let(body, lambda escaped: with_sizes(turn.role, header, escaped))

        def with_sizes(role: Column, header: Column, body: Column) -> Column:
            loss_bytes = octet_length(body) - (0 if learn_turn_end else turn_end_bytes)
            sizes = struct(
                (octet_length(header) + octet_length(body)).alias("whole"),
                octet_length(header).alias("head"),
                when(role.isin(*template.learned_roles), loss_bytes)
                .otherwise(0)
                .alias("learned"),
            )
            return struct(concat(header, body).alias("text"), sizes.alias("sizes"))

        parts = _group_turns(turns, part_bytes).withColumn(
            "turns", transform("turns", render_turn)
        )
        text = concat_ws("", when(col("part") == 0, template.begin), "turns.text")
        schema = f"{_KEY_SCHEMA}, text string, ids array<int>, loss_mask array<boolean>"
        rendered_df = parts.withColumns({"text": text, "turns": col("turns.sizes")})
        return map_rows(rendered_df, self._encode, schema, by="text")

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Reconstruct ``text``, ``turns`` and the ``learned`` texts from only ``ids`` and ``loss_mask``.

        ``turns`` and ``learned`` are unescaped, so they show what a model would be trained on.
        """
        tokens_df = formatted_df.select(
            "conv_id", "part", "n_parts", "ids", "loss_mask"
        )
        decoded_df = map_rows(
            tokens_df,
            self._decode,
            f"{_KEY_SCHEMA}, text string, learned array<string>",
            by="ids",
        )
        loss_texts = transform("learned", lambda text: self._template.unescape(text))
        return decoded_df.withColumns(
            {"turns": self._template.turns(col("text")), "learned": loss_texts}
        )

    def _encode(self, batch: pa.RecordBatch) -> Columns:
        """Tokenize a batch and build its loss mask. Spans are byte offsets from the start of the batch."""
        ids, (_, text_offsets) = self._codec.get().encode(batch["text"]), flatten_bytes(
            batch["text"]
        )
        relative_starts, token_offsets = flatten_lists(self._codec.get().offsets(ids))
        token_bounds = np.append(
            text_offsets[offsets_to_run_ids(token_offsets)]
            + relative_starts.to_numpy(),
            text_offsets[-1],
        )

        turns, turn_offsets = flatten_lists(batch["turns"])
        turn_bytes, header_bytes, loss_bytes = (
            turns.field(name).to_numpy() for name in ("whole", "head", "learned")
        )
        turn_bounds = lengths_to_offsets(turn_bytes)
        # Align the end of each conversation's last turn with the end of its text.
        starts = (
            turn_bounds[:-1]
            + header_bytes
            + (text_offsets - turn_bounds[turn_offsets])[1:][
                offsets_to_run_ids(turn_offsets)
            ]
        )
        starts, ends = starts[loss_bytes > 0], (starts + loss_bytes)[loss_bytes > 0]

        next_span = np.searchsorted(ends, token_bounds[:-1], "right")
        mask = np.append(starts, text_offsets[-1])[next_span] < token_bounds[1:]
        return {"ids": ids, "loss_mask": to_list_array(mask, token_offsets)}

    def _decode(self, batch: pa.RecordBatch) -> Columns:
        (ids, offsets), mask = flatten_lists(batch["ids"]), np.asarray(
            batch["loss_mask"].flatten()
        )
        run_starts = np.flatnonzero(mask[1:] & ~mask[:-1]) + 1
        runs = to_list_array(
            ids.filter(mask), lengths_to_offsets(mask)[np.append(run_starts, len(mask))]
        )
        loss_texts = to_list_array(
            self._codec.get().decode(runs), np.searchsorted(run_starts, offsets)
        )
        return {"text": self._codec.get().decode(batch["ids"]), "learned": loss_texts}


def _group_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the ordered ``turns`` of each conversation, or of each part of an oversized one."""
    normalized_df = turns.select(
        col("conv_id").cast("long"), "turn", text_or_empty("role"), text_or_empty()
    )
    n_bytes = F.sum(octet_length("role") + octet_length("text") + _MARKER_BYTES).alias(
        "n_bytes"
    )
    sized_df = with_part_counts(
        normalized_df,
        normalized_df.groupBy("conv_id").agg(n_bytes),
        "conv_id",
        part_bytes,
    )

    # Assign parts by cumulative byte offset, which works for any turn numbering and turn size.
    turn_sizes = (
        sized_df.filter("n_parts > 1")
        .groupBy("conv_id", isnull("turn").alias("last"), "turn")
        .agg(n_bytes)
    )
    cumulative_sizes = with_running_sum(
        turn_sizes, ["conv_id"], ["last", "turn"], col("n_bytes")
    )
    turn_parts = cumulative_sizes.select(
        "conv_id",
        "turn",
        expr(f"(running_sum - n_bytes) DIV {part_bytes}").alias("part"),
    )
    assigned_df = lookup(
        sized_df, broadcast_if_small(turn_parts.filter("part > 0")), ["conv_id", "turn"]
    ).fillna({"part": 0})

    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", "role", "text"))
    )
    return assigned_df.groupBy("conv_id", "part", "n_parts").agg(
        sorted_turns.alias("turns")
    )
