"""Chat records of any known layout as one marked-up text with a loss mask.

A record is a JSON object. The hash of its nested field paths names its layout, and a table of
declarative mappings says for each layout where the turns are. The turns are written with markers;
control strings inside them are escaped so that reading back gives the same turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What turn markers of common templates look like after their first bracket.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
ESCAPE, UNESCAPE = re.compile(r"([<\[]\\*)" + CONTROL), re.compile(r"([<\[]\\*)\\" + CONTROL)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``fields`` lists (role, field) for layouts with one field a turn. ``each`` names a list of turns,
    with ``role`` and ``text`` as the fields of its items and ``roles`` as other names of roles.
    """

    fields: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[set[str]]:
        """The sets of field paths that records of this layout have."""
        return [{name for _, name in self.fields}] if self.fields else [{f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}, {f"{self.each}[]"}]

    def turns(self, record: dict[str, Any]) -> list[tuple[str, str]]:
        if self.fields:
            return [(role, _text(record.get(name))) for role, name in self.fields]
        names = dict(self.roles)
        roles = [_text(t.get(self.role)) for t in record[self.each]]  # a turn may lack a field that others have
        return [(names.get(role, role), _text(t.get(self.text))) for role, t in zip(roles, record[self.each], strict=True)]


LAYOUTS = (
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "question"), ("assistant", "answer"))),
    Layout(each="messages"),
    Layout(each="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
)


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all leaves; items of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) if value else {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    """Name of a layout: a hash of its field paths, in any order."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """Write turns with markers; return the text and the spans of assistant texts, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = BEGIN + ESCAPE.sub(r"\1\\", role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        body = ESCAPE.sub(r"\1\\", text)
        at += len(head)
        if role == "assistant":
            spans.append({"start": at, "end": at + len(body)})
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    turns = []
    for part in formatted.split(BEGIN)[1:]:
        role, text = part[: -len(END)].split("\n", 1)
        turns.append((UNESCAPE.sub(r"\1", role).replace("%0A", "\n").replace("%25", "%"), UNESCAPE.sub(r"\1", text)))
    return turns


def format_chats(records: DataFrame, id_col: str, record_col: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return (id, layout, formatted, loss) for each JSON record.

    ``layout`` is the fingerprint of the record's field paths and ``loss`` lists the spans to learn
    from. A record of unknown layout keeps its fingerprint, with null in the other two columns, so
    that a mapping can be added. Records that are null or no JSON get null in all three.
    """
    known = {fingerprint(paths): layout for layout in layouts for paths in layout.paths()}
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def one(raw: str | None) -> tuple[str | None, str | None, list[dict[str, int]] | None]:
        try:
            record = json.loads(raw or "")
        except ValueError:
            return None, None, None
        name = fingerprint(field_paths(record))
        return (name, *render(known[name].turns(record))) if name in known else (name, None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [one(raw) for raw in part.column(1).to_pylist()]
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.string(), span))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "layout", "formatted", "loss"])

    kind = records.schema[id_col].dataType.simpleString()
    return records.select(F.col(id_col).alias("id"), record_col).mapInArrow(run, f"id {kind}, layout string, formatted string, loss array<struct<start:long,end:long>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: number and digest of their turns, and length and digest of what is learnt."""
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(formatted: str, loss: list[dict[str, int]]) -> tuple[int, str, int, str, int]:
        turns = read_turns(formatted)
        learnt = "".join(UNESCAPE.sub(r"\1", formatted[s["start"] : s["end"]]) for s in loss)
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(formatted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        for batch in batches:
            found = [digest(f, s) for f, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([f[i] for f in found], k) for i, k in enumerate(kinds))], names)

    kind = chats.schema["id"].dataType.simpleString()
    return chats.where("formatted is not null").select("id", "formatted", "loss").mapInArrow(
        run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
