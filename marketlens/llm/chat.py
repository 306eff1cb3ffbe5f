"""Chat records of many layouts, brought to canonical turns and formatted for training.

A record is a JSON object. The hash of its nested field paths, its schema fingerprint, selects a declarative mapping
from ``LAYOUTS`` that says where its turns are. The canonical turns are then written with turn markers; control
strings inside texts are escaped reversibly, and the loss mask covers exactly the assistant's texts.

A null, malformed, unknown or too deeply nested record has no turns and a null ``formatted``. Missing roles and texts
count as empty, and roles and texts that aren't strings as their JSON. An entry of a list of turns that isn't an object is
no turn. Texts may have any length; repeated records are formatted alike.
"""

from __future__ import annotations

import hashlib
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

START, END = "<|im_start|>", "<|im_end|>\n"
FORMATTED = "struct<fingerprint:string,formatted:string,loss:array<struct<start:int,end:int>>>"
TURNS = "struct<turns:array<struct<role:string,text:string>>,loss_text:string>"

# Field paths of a layout, and how to read it: either the list of turns with the fields of role and text, or the
# fields that hold one turn each, in order, with their role.
LAYOUTS: list[tuple[list[str], dict]] = [
    (["messages[].role", "messages[].content"], {"turns": "messages", "role": "role", "text": "content"}),
    (["conversations[].from", "conversations[].value"], {"turns": "conversations", "role": "from", "text": "value"}),
    (["prompt", "response"], {"fields": [("user", ["prompt"]), ("assistant", ["response"])]}),
    (["prompt", "completion"], {"fields": [("user", ["prompt"]), ("assistant", ["completion"])]}),
    (["question", "answer"], {"fields": [("user", ["question"]), ("assistant", ["answer"])]}),
    (["instruction", "output"], {"fields": [("user", ["instruction"]), ("assistant", ["output"])]}),
    (
        ["instruction", "input", "output"],
        {"fields": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    ),
    (
        ["system", "prompt", "response"],
        {"fields": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
    ),
]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """Nested field paths of a JSON value; list elements share the path ``[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: str | None) -> tuple[str | None, list[tuple[str, str]] | None]:
    """Fingerprint and turns, as (role, text), of one JSON record."""
    try:
        value = json.loads(record or "")
        key = fingerprint(field_paths(value))
    except (ValueError, RecursionError):
        return None, None
    mapping = _MAPPINGS.get(key)
    if mapping is None:
        return key, None
    if "fields" in mapping:
        return key, [
            (role, "\n".join(_text(value[f]) for f in fields if value[f] not in (None, "")))
            for role, fields in mapping["fields"]
        ]
    turns = [(_text(t.get(mapping["role"])), _text(t.get(mapping["text"]))) for t in value[mapping["turns"]] if isinstance(t, dict)]
    return key, [(ROLE_NAMES.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    """No ``<|`` is left in the result: a backslash goes before the bar, after any that are there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text and the code-point spans of the assistant's texts in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(END).partition("\n")
        turns.append((json.loads(f'"{unescape(role)}"'), unescape(text)))
    return turns


def chat_format(record: Column) -> Column:
    """Fingerprint, marked-up text and loss mask of a column of JSON records, of type ``FORMATTED``."""

    @pandas_udf(FORMATTED)
    def formatted(records: pd.Series) -> pd.DataFrame:
        rows = []
        for record in records:
            key, turns = canonical_turns(record)
            text, loss = format_turns(turns) if turns is not None else (None, None)
            rows.append((key, text, loss and [{"start": a, "end": b} for a, b in loss] if loss else loss))
        return pd.DataFrame(rows, columns=["fingerprint", "formatted", "loss"])

    return formatted(record)


def chat_read(formatted: Column, loss: Column) -> Column:
    """Turns and the text under the loss mask, read back from formatted text, of type ``TURNS``."""

    @pandas_udf(TURNS)
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = [{"role": role, "text": t} for role, t in read_turns(text or "")]
            rows.append((turns, "".join(unescape(text[m["start"] : m["end"]]) for m in (mask if mask is not None else []))))
        return pd.DataFrame(rows, columns=["turns", "loss_text"])

    return read(formatted, loss)


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per turn.

    Turns are ordered by turn number, then role and text; null numbers come first. Null roles and texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return turns.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted: conv_id, fingerprint, formatted text and loss mask."""
    return conversation_records(conversations).select("conv_id", chat_format(F.col("record")).alias("f")).select(
        "conv_id", "f.*"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when read back: turns and trained text, as counts and digests."""
    read = formatted_conversations(conversations).withColumn("r", chat_read(F.col("formatted"), F.col("loss")))
    turns = F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("r.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("r.loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("r.loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
