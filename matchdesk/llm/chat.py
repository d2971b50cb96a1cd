"""Chat formatting: validate turn order with a role state machine and render turns into segments with a template."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.llm.texts import Batches, Columns, map_batches

# Conversations are partitioned into blocks of this many turn numbers to spread long ones across tasks.
TURNS_PER_BLOCK = 1024

# Label prefix for roles that the template does not declare. The URL-encoded role name follows it.
_UNKNOWN_ROLE_PREFIX = "Other="


@dataclass(frozen=True)
class Role:
    """A state in the role state machine: its label, its allowed transitions and whether it counts towards the loss."""

    label: str
    may_follow: tuple[str, ...] = ()
    may_open: bool = False
    may_close: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + label + separator``, its escaped text, and ``closing``.

    Within the text, ``escape`` becomes ``escape + "0"`` and the i-th of the ``controls`` becomes
    ``escape + str(i)``. This prevents marker injection and keeps the escaping reversible.
    """

    roles: Mapping[str, Role]
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        reserved = set(self.escape + "0123456789")
        if (
            len(reserved) != 11
            or len(self.controls) > 9
            or any(not c or reserved & set(c) for c in self.controls)
        ):
            raise ValueError(
                "Give one escape character and up to nine control strings without it or digits."
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "The opening and the closing must each contain a control string."
            )
        labels = {role.label for role in self.roles.values()}
        if len(labels) < len(self.roles) or any(
            self.separator in label for label in labels
        ):
            raise ValueError("Labels must differ, and must not contain the separator.")

    def escaped(self, text: Column) -> Column:
        for code, string in enumerate((self.escape, *self.controls)):
            text = F.replace(text, F.lit(string), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, string in reversed(list(enumerate((self.escape, *self.controls)))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(string))
        return text

    def label_of(self, role: Column) -> Column:
        known_label = _map_lookup(
            role, {name: spec.label for name, spec in self.roles.items()}
        )
        return F.coalesce(
            known_label, F.concat(F.lit(_UNKNOWN_ROLE_PREFIX), F.url_encode(role))
        )

    def role_of(self, label: Column) -> Column:
        known_role = _map_lookup(
            label, {spec.label: name for name, spec in self.roles.items()}
        )
        return F.coalesce(
            known_role,
            F.url_decode(F.substr(label, F.lit(len(_UNKNOWN_ROLE_PREFIX) + 1))),
        )

    def has(self, role: Column, flag: str) -> Column:
        """Return whether ``role`` is declared with ``flag`` set."""
        return role.isin(
            [name for name, spec in self.roles.items() if getattr(spec, flag)]
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid. The initial state is null."""
        allowed = F.when(state.isNull(), self.has(role, "may_open"))
        for name, spec in self.roles.items():
            allowed = allowed.when(role == name, state.isin(list(spec.may_follow)))
        return allowed.otherwise(False)


DEFAULT_TEMPLATE = ChatTemplate(
    {
        "system": Role("System", may_open=True),
        "user": Role("User", may_follow=("system", "assistant"), may_open=True),
        "assistant": Role(
            "Assistant", may_follow=("user", "tool"), may_close=True, loss=True
        ),
        "tool": Role("Tool", may_follow=("assistant", "tool")),
    }
)


def _map_lookup(key: Column, table: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in table.items() for text in pair)), key
    )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format rows of ``(conv_id, turn, role, text)``, returning one output row per input row.

    The result has ``conv_id``, a zero-based ``position``, ``segments`` (an array of ``text`` and ``loss``),
    ``in_order`` (the role transition is valid) and ``may_close`` (the conversation may end after this turn).

    No rows are dropped. An out-of-order turn is flagged, and validation continues from its role. Rows
    are ordered by turn (nulls last), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty, an undeclared role is out of order and excluded from the loss, and
    rows with a null ``conv_id`` form one conversation.
    """
    role = F.col("role")
    has_loss = template.has(F.col("role"), "loss")
    segments = [
        (
            F.concat(
                F.lit(template.opening),
                template.label_of(role),
                F.lit(template.separator),
            ),
            F.lit(False),
        ),
        (template.escaped(F.col("text")), has_loss),
        (F.lit(template.closing), has_loss & F.lit(template.loss_on_closing)),
    ]
    return _with_states(conversations).select(
        "conv_id",
        "position",
        F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        ).alias("segments"),
        template.allows(F.col("state"), role).alias("in_order"),
        template.has(role, "may_close").alias("may_close"),
    )


def _with_states(conversations: DataFrame) -> DataFrame:
    """Add each turn's position and preceding state, carrying both across blocks through a narrow per-block summary."""
    turns = conversations.selectExpr(
        "conv_id",
        f"struct(conv_id, turn div {TURNS_PER_BLOCK} AS number) AS block",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_summaries = (
        turns.groupBy("block")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "block",
            (F.sum("size").over(conv_window) - F.col("size")).alias("turns_before"),
            F.lag("last_role").over(conv_window).alias("entry_state"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return turns.join(block_summaries, "block").withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(block_window) - 1,
            "state": F.coalesce(F.lag("role").over(block_window), "entry_state"),
        }
    )


def parse_turns(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Concatenate each turn's segments into ``written`` and recover its ``role``, ``text`` and ``loss_text``."""
    rendered = F.array_join("segments.text", "")
    body = F.substring_index(
        F.substr(rendered, F.lit(len(template.opening) + 1)), template.closing, 1
    )
    label = F.substring_index(body, template.separator, 1)
    return formatted.withColumns(
        {
            "written": rendered,
            "role": template.role_of(label),
            "text": template.unescaped(
                F.substr(body, F.length(label) + len(template.separator) + 1)
            ),
            "loss_text": template.unescaped(
                F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")
            ),
        }
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted turns and return each conversation's counts, SHA-256 digests and validation result.

    SHA-256 cannot be parallelised, so each conversation's turns stream through one task in constant memory.
    """
    turns = parse_turns(formatted, template).selectExpr(
        "conv_id",
        "position",
        "role",
        "text",
        "loss_text",
        "length(written) AS chars",
        "in_order",
        "may_close",
    )
    return map_batches(
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "position"),
        _digest_batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_out_of_order long, accepted boolean",
    )


def _digest_batches(batches: Batches) -> Iterator[Columns]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(turns, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_conversation(conv_id: int | None, turns: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_out_of_order": 0}
    may_close = False
    for turn in turns:
        turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(turn["loss_text"].encode())
        totals["n_turns"] += 1
        totals["loss_chars"] += len(turn["loss_text"])
        totals["formatted_chars"] += turn["chars"]
        totals["n_out_of_order"] += not turn["in_order"]
        may_close = turn["may_close"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {
        "conv_id": conv_id,
        **totals,
        **digests,
        "accepted": may_close and not totals["n_out_of_order"],
    }
