"""Format conversations with any chat template and find what each turn adds.

The template is a black box that renders a list of turns. Rendering successive prefixes and comparing
neighbouring outputs shows where each turn lies; an output that does not begin with the one before it
comes from a template that rewrites history, which is reported. Replacing an assistant's text by two
probes shows where the text itself begins and ends, and so what the loss covers.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# A line break inside a role, which ends at the first real one.
NEW_LINE, ESCAPED_LINE = "\n", "\\n"
TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
# Strings that tokenizers and common templates treat as control marks; texts must not hold them as such.
CONTROL = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, sorted(CONTROL, key=len, reverse=True))))
TURN_SCHEMA = "position long, role string, text string, formatted string, loss_start long, loss_chars long"


class HistoryRewritten(ValueError):
    """The template changed the output of earlier turns when a turn was added."""


def escape(text: str) -> str:
    """Double every backslash and put one into each control string, which is then ordinary text."""
    return _CONTROL.sub(lambda mark: mark.group()[0] + "\\" + mark.group()[1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: a mark, the role on a line, the text, an end mark."""
    return "".join(f"{TURN_START}{escape(role).replace(NEW_LINE, ESCAPED_LINE)}\n{escape(text)}{TURN_END}" for role, text in turns)


@dataclass(frozen=True)
class Span:
    """What one turn adds to the output, and where its own text lies in that."""

    formatted: str
    text_start: int
    text_end: int


def locate(template: Template, before: list[Turn], turn: Turn, earlier: str | None = None, learned: bool = True) -> Span:
    """Compare the output for ``before`` (``earlier``, if at hand) with the one that ``turn`` is added to.

    The text of a ``learned`` turn is then found with probes that differ from it at both ends.
    """
    if earlier is None:
        earlier = template(before) if before else ""
    whole = template([*before, turn])
    if not whole.startswith(earlier):
        raise HistoryRewritten(f"adding a {turn[0]} turn changed the turns before it")
    if not learned:
        return Span(whole[len(earlier) :], 0, 0)
    role, text = turn
    bare = template([*before, (role, "")])
    shown = len(whole) - len(bare)
    if not text or not shown:
        at = len(os.path.commonprefix([template([*before, (role, "a")]), template([*before, (role, "b")])]))
        return Span(whole[len(earlier) :], at - len(earlier), at - len(earlier))
    probe = next(letter for letter in "abc" if letter not in (text[0], text[-1]))
    start = len(os.path.commonprefix([whole, template([*before, (role, probe)])])) - len(earlier)
    return Span(whole[len(earlier) :], start, start + shown)


def format_conversations(turns: DataFrame, template: Template = marked_turns, conversation: str = "conv_id", order: str = "turn",
                         independent: bool = False) -> DataFrame:
    """One row per turn: its position from 0, role, text, what it adds to the output, and its loss span.

    Joining ``formatted`` by position gives the conversation. The loss span (start and length within
    ``formatted``) covers assistant texts and is empty for others. Null roles and texts count as
    empty; null turn numbers come first, ties go by role and text, repeated rows are turns of their
    own. The template renders every opening of a conversation, so a task holds the conversation and its
    output. For templates that render each turn by itself, ``independent`` leaves out the turns before the
    one that is added: it saves time on very long conversations, but can't notice a rewritten history.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, before, earlier = object(), 0, [], ""
        for batch in batches:
            rows = []
            for key, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != current:
                    current, position, before, earlier = key, 0, [], ""
                learned = role == "assistant"
                span = locate(template, before, (role, text), earlier, learned)
                rows.append((key, position, role, text, span.formatted, span.text_start, span.text_end - span.text_start))
                if not independent:
                    before.append((role, text))
                    earlier += span.formatted
                position += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True) if rows else [[]] * 7,
                [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()], strict=True)],
                [conversation, *(field.split()[0] for field in TURN_SCHEMA.split(", "))])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = turns.repartition(conversation).sortWithinPartitions(conversation, order, role, text)
    return ordered.select(F.col(conversation).cast("long"), role.alias("role"), text.alias("text")).mapInArrow(render, f"{conversation} long, {TURN_SCHEMA}")


def parse_turn(formatted: str) -> Turn:
    """Role and text of one turn in the library's own template."""
    role, _, text = formatted.removeprefix(TURN_START).removesuffix(TURN_END).partition("\n")
    return re.sub(r"\\([\\n]?)", lambda m: NEW_LINE if m.group(1) == "n" else m.group(1), role), unescape(text)


def conversation_digest(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted turns back; per conversation the digests of its turns and of the text under the loss."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> tuple:
            return key, turns, every.hexdigest(), chars, loss.hexdigest(), total

        open_, key, turns, chars, total, every, loss = False, None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            done = []
            for one, output, start, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if not open_ or one != key:
                    if open_:
                        done.append(closed())
                    open_, key, turns, chars, total, every, loss = True, one, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text = parse_turn(output)
                learned = unescape(output[start : start + length])
                every.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                turns, chars, total = turns + 1, chars + len(learned), total + len(output)
            if done:
                yield pack(done)
        if open_:
            yield pack([closed()])

    ordered = formatted.repartition(conversation).sortWithinPartitions(conversation, "position")
    return ordered.select(conversation, "formatted", "loss_start", "loss_chars").mapInArrow(
        read, f"{conversation} long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
