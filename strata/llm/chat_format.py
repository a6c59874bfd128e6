"""Format conversations for training, with a loss mask over the replies.

A template declares the control strings around a turn, the roles that bear loss,
and which role may follow which.  A finite-state machine walks the turns of each
conversation in order, checks the roles, and emits text segments, each with a flag
that tells whether it counts for the loss.  Control strings inside texts are
escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

from strata.llm.text import map_keyed


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings and role order.

    ``after`` maps a state, the last role or ``start``, to the roles that may come
    next.  Control strings are two characters or longer and don't overlap.
    """

    begin: str = "<s>"
    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    after: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "start": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant", "tool"}),
        }
    )

    def _inside(self, slashes: str) -> re.Pattern[str]:
        controls = (self.begin, self.role, self.text, self.end)
        return re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?={re.escape(c[1:])})" for c in controls))

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of every control string, escaped ones included."""
        return self._inside(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._inside(r"\\+").sub(lambda m: m[0][1:], text)

    def format_turn(self, role: str, text: str, first: bool) -> tuple[list[str], list[bool]]:
        """The segments of a turn, and for each whether it counts for the loss."""
        head = f"{self.begin if first else ''}{self.role}{self.escape(role)}{self.text}"
        return [head, self.escape(text), self.end], [False, role in self.loss_roles, False]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """The role and text of a formatted turn."""
        role, text = formatted.removeprefix(self.begin).removeprefix(self.role).removesuffix(self.end).split(self.text, 1)
        return self.unescape(role), self.unescape(text)


def in_turn_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations per partition, each sorted by turn; ties go by role and text."""
    order = ["conv_id", "turn", "role", "text"]
    return conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn, in order: ``conv_id``, ``turn_no``, ``segments``, ``loss`` and ``in_order``.

    A conversation's formatted text is all of its segments joined.  ``loss`` holds a
    flag per segment: true for the texts of roles that bear loss.  ``in_order``
    tells whether the role may follow the one before.
    Missing roles and texts are empty strings; repeated rows are turns of their
    own.  Turns stream through a task one by one, so a conversation of any length
    fits in memory.
    """

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, number, state = object(), 0, "start"
        for rows in frames:
            out = []
            for key, role, text in zip(rows["conv_id"], rows["role"], rows["text"]):
                role, text = role or "", text or ""
                if key != current:
                    current, number, state = key, 0, "start"
                fine = role in template.after.get(state, ())
                out.append((key, number, *template.format_turn(role, text, number == 0), fine))
                number, state = number + 1, role
            yield pd.DataFrame(out, columns=["conv_id", "turn_no", "segments", "loss", "in_order"])

    return map_keyed(
        in_turn_order(conversations), "conv_id", formatted,
        "turn_no int, segments array<string>, loss array<boolean>, in_order boolean",
    )


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Check values per conversation, read from its formatted turns.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text
    under the loss), ``formatted_chars`` and ``valid`` (every role was in order).
    ``formatted`` must come from ``format_conversations`` without a shuffle since.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        open_one = None

        def closed() -> tuple:
            key, turns, all_text, loss, loss_text, size, valid = open_one
            return key, turns, all_text.hexdigest(), loss, loss_text.hexdigest(), size, valid

        for rows in frames:
            done = []
            for row in rows.itertuples(index=False):
                if row.turn_no == 0:
                    if open_one:
                        done.append(closed())
                    open_one = [row.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(row.segments)
                role, text = template.read_turn(written)
                learnt = "".join([template.unescape(part) for part, flag in zip(row.segments, row.loss) if flag])
                open_one[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                open_one[4].update(learnt.encode("utf-8", "surrogatepass"))
                open_one[1] += 1
                open_one[3] += len(learnt)
                open_one[5] += len(written)
                open_one[6] = open_one[6] and bool(row.in_order)
            yield pd.DataFrame(done, columns=columns)
        if open_one:
            yield pd.DataFrame([closed()], columns=columns)

    return map_keyed(
        formatted, "conv_id", read,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean",
    )
