"""Format conversations for training as prefix trees.

Conversations that begin with the same turns share them: a sequence holds the
turns of such conversations depth-first, each shared turn once. Every turn
carries the position that its first character has within its own conversation
and the intervals of the sequence that it may attend to, its ancestors.
Offsets and positions count code points, as tokenisers' offset mappings do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import map_rows

#: A sequence takes no further turn beyond this length; a longer conversation stands alone.
MAX_CHARS = 32_768
#: Conversations that may end in one sequence; copies of one conversation add no characters.
MAX_CONVERSATIONS = 1_024

_SEQUENCE = (
    "text string, turns array<struct<start:int,end:int,text_start:int,text_end:int,parent:int,"
    "position:int,loss:boolean,attends:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:bigint,last_turn:int>>")

_CONTROL = re.compile(r"\\|<turn |</turn>|>(?=\n)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEAD, _TAIL = "<turn ", "</turn>\n"


def escape(text: str) -> str:
    """Put a backslash before backslashes and all that could pass for a turn's marks."""
    return _CONTROL.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


class _Sequence:
    """The open sequence: its text so far and the path to the turn written last."""

    def __init__(self) -> None:
        self.parts, self.size, self.turns, self.ends = [], 0, [], []
        self.path: list[tuple[str, str]] = []
        self.nodes: list[int] = []

    def add(self, turn: tuple[str, str]) -> None:
        role, text = turn
        head, body = f"{_HEAD}{escape(role)}>\n", escape(text)
        parent = self.nodes[-1] if self.nodes else -1
        start = self.size
        position, attends = 0, []
        if self.nodes:
            up = self.turns[parent]
            position = up["position"] + up["end"] - up["start"]
            attends = [*up["attends"], {"start": up["start"], "end": up["end"]}]
            if len(attends) > 1 and attends[-2]["end"] == up["start"]:
                attends[-2:] = [{"start": attends[-2]["start"], "end": up["end"]}]
        text_start = start + len(head)
        self.size = text_start + len(body) + len(_TAIL)
        self.parts += [head, body, _TAIL]
        self.nodes.append(len(self.turns))
        self.path.append(turn)
        self.turns.append({
            "start": start, "end": self.size, "text_start": text_start,
            "text_end": text_start + len(body), "parent": parent, "position": position,
            "loss": role == "assistant", "attends": attends})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.ends}


def _sequences(conversations, max_chars: int, max_conversations: int) -> Iterator[dict]:
    """Sequences of conversations that arrive in the order of their turns."""
    open_ = _Sequence()
    for conv_id, turns in conversations:
        turns = [(t["role"], t["text"]) for t in turns]
        shared = 0
        for a, b in zip(open_.path, turns):
            if a != b:
                break
            shared += 1
        more = sum(len(r) + len(t) + 16 for r, t in turns[shared:])
        if open_.ends and (not shared or open_.size + more > max_chars
                           or len(open_.ends) >= max_conversations):
            yield open_.row()
            open_, shared = _Sequence(), 0
        del open_.path[shared:], open_.nodes[shared:]
        for turn in turns[shared:]:
            open_.add(turn)
        open_.ends.append({"conv_id": conv_id, "last_turn": open_.nodes[-1]})
    if open_.ends:
        yield open_.row()


def format_conversations(rows: DataFrame, max_chars: int = MAX_CHARS,
                         max_conversations: int = MAX_CONVERSATIONS) -> DataFrame:
    """Sequences that hold all conversations, turns that they share once.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are ordered by turn (null first), ties by role and
    text, and repeated rows are repeated turns. Null roles and texts count as
    empty; rows with a null conv_id make up one conversation.

    Returns one row per sequence: text, turns (bounds in the text, the bounds
    of the turn's own words, parent turn or -1, position, whether its words
    bear loss, and what it attends to) and conversations (conv_id and its
    last turn; parents lead to the first).

    Sorting by the hashes of all turns brings shared beginnings together and
    still lets Spark deal one very common first turn, or many copies of one
    conversation, to several tasks. Where a sequence is full or a task ends,
    the next one repeats the shared turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = (rows.select("conv_id", turn.alias("t")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    kind = StructType.fromDDL(_SEQUENCE)

    def run(batches):
        arrow = to_arrow_schema(kind)
        found = (pair for b in batches for i in range(0, b.num_rows, 256)
                 for pair in zip(b.column("conv_id").slice(i, 256).to_pylist(),
                                 b.column("turns").slice(i, 256).to_pylist(), strict=True))
        held, size = [], 0
        for row in _sequences(found, max_chars, max_conversations):
            held.append(row)
            size += len(row["text"])
            if size > 2_000_000:
                yield pa.RecordBatch.from_pylist(held, schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    return ordered.select("conv_id", "turns").mapInArrow(run, kind)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """Take formatted sequences apart again.

    Returns for each conversation conv_id, turns (role and text, unescaped),
    loss_text (the words under the loss mask, unescaped) and formatted_chars
    (the length of its own path through the sequence).
    """
    def rows(cols):
        out = {"conv_id": [], "turns": [], "loss_text": [], "formatted_chars": []}
        for text, turns, ends in zip(cols["text"], cols["turns"], cols["conversations"],
                                     strict=True):
            for end in ends:
                path, at = [], end["last_turn"]
                while at >= 0:
                    path.append(turns[at])
                    at = turns[at]["parent"]
                path.reverse()
                own = [unescape(text[t["text_start"]:t["text_end"]]) for t in path]
                roles = [unescape(text[t["start"] + len(_HEAD):t["text_start"] - 2]) for t in path]
                out["conv_id"].append(end["conv_id"])
                out["turns"].append([{"role": r, "text": x}
                                     for r, x in zip(roles, own, strict=True)])
                out["loss_text"].append("".join(
                    x for t, x in zip(path, own, strict=True) if t["loss"]))
                out["formatted_chars"].append(sum(t["end"] - t["start"] for t in path))
        return out

    return map_rows(sequences.select("text", "turns", "conversations"), rows,
                    "conv_id bigint, turns array<struct<role:string,text:string>>, "
                    "loss_text string, formatted_chars bigint")
