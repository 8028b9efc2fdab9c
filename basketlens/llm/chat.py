"""Chat formatting: the roles of conversation lines by a hidden Markov model.

A message with a declared role keeps it, and its text, whatever the text says.
Only messages without one are read as transcripts.  There, every line shows
signs: a speaker marker at its start, how long it is and whether it asks.  The
states are the roles; their chances are counted over all messages of known
role.  The best path through a conversation (Viterbi) gives each line a role,
also where the marker is missing, and lines of one role within a message
become one turn.

Conversations are worked on in pieces of bounded size.  Where one has several,
the best weights between the roles at the ends of each piece are chained
first, so that the pieces can then be decoded apart with the same result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.tables import stored
from basketlens.session import ship_package

ROLES = ("system", "user", "assistant")
#: Other names that mark a speaker.
ALIASES = {"human": "user", "prompter": "user", "customer": "user", "question": "user", "bot": "assistant", "gpt": "assistant", "ai": "assistant", "model": "assistant", "agent": "assistant", "answer": "assistant"}
MARKER = re.compile(rf"^[\s#*<|\[]*({'|'.join([*ROLES, *ALIASES])})[\s*|]*[:>\]]+[\s*]*", re.IGNORECASE)
#: Added to the number of a role that the message itself declares.
DECLARED = len(ROLES)
#: Chance that a marker names the right role; unusual turns are far more common than wrong markers.
TRUST = 0.999999
SIGNS = 64
PIECE_MESSAGES, PIECE_CHARS = 1000, 4 << 20


def role_number(name: str | None) -> int:
    """Place of a role in ``ROLES``, also by alias; -1 for none."""
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else -1


def observed(role: str | None, text: str | None) -> list[tuple[str, str, int, int]]:
    """Each line of a message, the line without its marker, the role marked there or -1, and its sign.

    Declared roles are numbered from ``DECLARED`` on.
    """
    lines, text = [], text or ""
    declared = role_number(role)
    for i, line in enumerate(text.split("\n")):
        found = MARKER.match(line) if declared < 0 else None
        marked = role_number(found[1]) if found else declared + DECLARED if declared >= 0 else -1
        size = len(line) if i else len(text)
        lines.append((line, line[found.end() :] if found else line, marked, 32 * (i > 0) + 2 * min(15, size.bit_length()) + line.rstrip().endswith("?")))
    return lines


def escaped(text: str) -> str:
    """The text with a backslash added in every ``<|``, so that it can't be read as a turn mark; removing one restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


class RoleModel:
    """Log chances of the first role, of a role after another (in the next message, in the same), and of signs by role."""

    def __init__(self, counts: dict[tuple[str, int, int], int]) -> None:
        n = len(ROLES)
        self.first, self.emit = np.ones(n), np.full((n, SIGNS), 0.5)
        self.step = np.stack([np.ones((n, n)), np.full((n, n), 0.01) + np.eye(n)])
        for (kind, a, b), times in counts.items():
            {"first": self.first, "next": self.step[0], "same": self.step[1], "sign": self.emit}[kind][(b,) if kind == "first" else (a, b)] += times
        self.first, self.step, self.emit = (np.log(x / x.sum(axis=-1, keepdims=True)) for x in (self.first, self.step, self.emit))

    def path(self, lines: list[tuple[bool, int, int]], entry: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Best weights of ending in each role, and the way back to the role before each line.

        ``entry`` holds the weights of the roles before the first line, or
        nothing at the start of a conversation.
        """
        weight, back = entry, []
        for inside, marked, sign in lines:
            here = self.emit[:, sign].copy()
            if marked >= DECLARED:
                here[np.arange(len(ROLES)) != marked - DECLARED] -= 1e9
            elif marked >= 0:
                here += np.log((1 - TRUST) / (len(ROLES) - 1))
                here[marked] += np.log(TRUST) - np.log((1 - TRUST) / (len(ROLES) - 1))
            if weight is None:
                weight, before = self.first + here, np.zeros(len(ROLES), np.int64)
            else:
                ways = weight[:, None] + self.step[int(inside)]
                before = ways.argmax(axis=0)
                weight = ways.max(axis=0) + here
            back.append(before)
        return weight, back


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted messages into pieces of one conversation each."""
    held: list[tuple] = []
    size = number = 0

    def piece() -> pa.RecordBatch:
        chat, turns, roles, texts = zip(*held)
        return pa.RecordBatch.from_arrays([pa.array(chat[:1], kinds[0]), pa.array([number]), *(pa.array([x], pa.list_(kind)) for x, kind in zip((turns, roles, texts), kinds[1:]))], ["chat", "piece", "turns", "roles", "texts"])

    for batch in batches:
        kinds = batch.schema.types
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and (row[0] != held[0][0] or len(held) >= PIECE_MESSAGES or size > PIECE_CHARS):
                yield piece()
                held, size, number = [], 0, number + 1
            held.append(row)
            size += len(row[3] or "")
    if held:
        yield piece()


def _lines(roles: list, texts: list) -> list[tuple[bool, int, int]]:
    """Whether each line continues a message, its marked role and its sign."""
    return [(i > 0, marked, sign) for role, text in zip(roles, texts) for i, (_, _, marked, sign) in enumerate(observed(role, text))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for roles, texts, last in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "last_before"))):
            known = role_number(last[0]) if last else None
            for inside, marked, sign in _lines(roles, texts):
                role = marked % DECLARED if marked >= 0 else known if inside else -1
                if role is not None and role >= 0:
                    counts["sign", role, sign] += 1
                    if known is None:
                        counts["first", 0, role] += 1
                    elif known >= 0:
                        counts["same" if inside else "next", known, role] += 1
                known = role
        kind, a, b = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_pydict({"kind": pa.array(kind, pa.string()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(list(counts.values()), pa.int64())})


def _weights(batches: Iterator[pa.RecordBatch], model: RoleModel) -> Iterator[pa.RecordBatch]:
    """Best weight from each role before a piece to each role at its end."""
    for batch in batches:
        tables = []
        for roles, texts in zip(batch.column("roles").to_pylist(), batch.column("texts").to_pylist()):
            lines = _lines(roles, texts)
            entries = [np.where(np.arange(len(ROLES)) == i, 0.0, -1e18) for i in range(len(ROLES))]
            tables.append(np.concatenate([model.path(lines, None)[0], *(model.path(lines, entry)[0] for entry in entries)]))
        yield pa.RecordBatch.from_arrays([batch.column("chat"), batch.column("piece"), pa.array(tables, pa.list_(pa.float64()))], ["chat", "piece", "weights"])


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """The role at the end of each piece of one conversation, and of the piece before it (-1 for none)."""
    rows, n = rows.sort_values("piece"), len(ROLES)
    tables = np.stack(rows["weights"]).reshape(len(rows), n + 1, n)
    weight, back = tables[0, 0], []
    for table in tables[1:, 1:]:
        ways = weight[:, None] + table
        back.append(ways.argmax(axis=0))
        weight = ways.max(axis=0)
    ends = [int(weight.argmax())]
    for before in reversed(back):
        ends.append(int(before[ends[-1]]))
    ends.reverse()
    return pd.DataFrame({"piece": rows["piece"], "entry": [-1, *ends[:-1]], "exit": ends})


def _render(batches: Iterator[pa.RecordBatch], model: RoleModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for chat, turns, roles, texts, entry, end in zip(*(batch.column(c).to_pylist() for c in ("chat", "turns", "roles", "texts", "entry", "exit"))):
            before = None if entry is None or entry < 0 else np.where(np.arange(len(ROLES)) == entry, 0.0, -1e18)
            weight, back = model.path(_lines(roles, texts), before)
            path = [int(weight.argmax()) if end is None else end]
            for step in reversed(back[1:]):
                path.append(int(step[path[-1]]))
            for turn, declared, text in zip(turns, roles, texts):
                parts: list[tuple[int, list[str]]] = []
                for line, bare, marked, _ in observed(declared, text):
                    role = path.pop()
                    line = bare if marked == role else line  # a marker goes only where it gave the role
                    if not parts or parts[-1][0] != role:
                        parts.append((role, []))
                    parts[-1][1].append(line)
                out += [(chat, turn, i, ROLES[role], declared is None or role != role_number(declared), escaped("\n".join(lines))) for i, (role, lines) in enumerate(parts)]
        types = [batch.schema.field("chat").type, batch.schema.field("turns").type.value_type, pa.int32(), pa.string(), pa.bool_(), pa.string()]
        columns = zip(*out) if out else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["chat", "turn", "part", "role", "recovered", "text"])


def format_chats(messages: DataFrame, chat_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Return the canonical turns of all conversations, one row each.

    Columns: conversation, turn, ``part`` (from 0, more than one where a
    message holds several speakers), ``role``, ``recovered`` (the role is not the declared one), and
    ``rendered``: the text between role and end marks, with a backslash added in ``<|`` where the text
    holds it.  Declared roles always stand, and the text of such messages is unchanged.  Joining a
    conversation's rows by turn and part gives its transcript.  Messages without a turn
    number come last; those without a conversation are one conversation.
    Repeated messages stay, a null text is an empty turn, other columns are ignored.
    """
    spark = messages.sparkSession
    ship_package(spark)
    chat_type, turn_type = (messages.schema[c].dataType.simpleString() for c in (chat_column, turn_column))
    sorted_rows = messages.select(F.col(chat_column).alias("chat"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text")).orderBy(
        "chat", F.col("turn").asc_nulls_last(), F.xxhash64("role", "text")
    )
    gathered = sorted_rows.mapInArrow(_pieces, f"chat {chat_type}, piece long, turns array<{turn_type}>, roles array<string>, texts array<string>")
    # Range-sorted partitions are numbered in order, so this number orders the pieces of a conversation.
    pieces = stored(gathered.withColumn("piece", F.spark_partition_id().cast("long") * (1 << 32) + F.col("piece")), "chat-pieces")
    ends = pieces.select("chat", "piece", F.array(F.element_at("roles", -1)).alias("last")).withColumn("last_before", F.lag("last").over(Window.partitionBy("chat").orderBy("piece")))
    counted = pieces.join(ends.filter("last_before is not null").select("piece", "last_before"), "piece", "left").select("roles", "texts", "last_before")
    counts = counted.mapInArrow(_count, "kind string, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n")).collect()  # one row per role and sign
    model = RoleModel({(kind, a, b): n for kind, a, b, n in counts})
    several = pieces.groupBy("chat").count().filter("count > 1").select("chat")
    cut = pieces.join(several, pieces["chat"].eqNullSafe(several["chat"]), "left_semi")
    borders = stored(cut.mapInArrow(partial(_weights, model=model), f"chat {chat_type}, piece long, weights array<double>").groupBy("chat").applyInPandas(_chain, "piece long, entry int, exit int"), "chat-borders")
    turns = pieces.join(borders, "piece", "left").mapInArrow(partial(_render, model=model), f"chat {chat_type}, turn {turn_type}, part int, role string, recovered boolean, text string")
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return turns.select(F.col("chat").alias(chat_column), F.col("turn").alias(turn_column), "part", "role", "recovered", rendered.alias("rendered"))
