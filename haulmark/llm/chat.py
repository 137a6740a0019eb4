"""Chat formatting: records of many layouts become turns, turns become marked-up training text.

A record's layout is told by its fingerprint, a hash of its nested field
paths, which selects a declarative mapping to canonical turns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_TURN = "struct<role:string,text:string>"

#: Layouts: the field paths they need, as ``field_paths`` writes them, and the turns they hold. A turn
#: source is a fixed role with the path of its text, or a list of turns with the names of
#: its role and text fields.
LAYOUTS: dict[str, tuple[str, Sequence[tuple[str, ...]]]] = {
    "messages": ("messages[].content,messages[].role", [("list", "messages", "role", "content")]),
    "conversations": ("conversations[].from,conversations[].value", [("list", "conversations", "from", "value")]),
    "no_messages": ("messages[]", [("list", "messages", "role", "content")]),
    "no_conversations": ("conversations[]", [("list", "conversations", "from", "value")]),
    "prompt_response": ("prompt,response", [("user", "prompt"), ("assistant", "response")]),
    "prompt_completion": ("completion,prompt", [("user", "prompt"), ("assistant", "completion")]),
    "question_answer": ("answer,question", [("user", "question"), ("assistant", "answer")]),
    "instruction": ("instruction,output", [("user", "instruction"), ("assistant", "output")]),
    "instruction_input": (
        "input,instruction,output",
        [("user", "instruction", "input"), ("assistant", "output")],
    ),
    "system_prompt": (
        "prompt,response,system",
        [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    ),
}

#: Other names for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The field paths of a VARIANT record, such as ``id`` or ``messages[].role``; ``messages[]`` for an empty list.

    Fields within more than one list or object are not told apart, as no
    supported layout needs them.
    """

    def paths(field: Column) -> Column:
        rows = F.try_variant_get(field["value"], "$", "array<map<string,variant>>")
        names = F.array_distinct(F.flatten(F.transform(rows, lambda row: F.map_keys(row))))
        listed = F.transform(names, lambda name: F.concat(field["key"], F.lit("[]."), name))
        return F.when(F.size(rows) == 0, F.array(F.concat(field["key"], F.lit("[]")))).otherwise(F.coalesce(listed, F.array(field["key"])))

    return F.flatten(F.transform(F.map_entries(F.try_variant_get(record, "$", "map<string,variant>")), paths))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def _renamed(turns: Column, role: str, text: str) -> Column:
    return F.transform(turns, lambda t: F.struct(t[role].alias("role"), t[text].alias("text")))


def _turns(record: Column, sources: Sequence[tuple[str, ...]]) -> Column:
    parts = []
    for source in sources:
        if source[0] == "list":
            _, path, role, text = source
            kind = f"array<struct<`{role}`:string,`{text}`:string>>"
            parts.append(_renamed(F.try_variant_get(record, f"$.{path}", kind), role, text))
        else:
            role, *fields = source
            texts = [F.try_variant_get(record, f"$.{name}", "string") for name in fields]
            parts.append(F.array(F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *texts).alias("text"))))
    return F.concat(*parts)


def canonical_turns(record: Column, paths: Column, layouts: Mapping[str, tuple] = LAYOUTS) -> Column:
    """``array<struct<role, text>>`` of a VARIANT record; null when it fits no layout.

    A record fits a layout when those of its paths that the layout needs have
    the layout's fingerprint; its other fields don't matter. Of several, the
    one that needs most paths is taken. Null roles and texts become empty strings, and roles get their canonical
    names.
    """
    found = F.lit(None).cast(f"array<{_TURN}>")
    for shape, sources in sorted(layouts.values(), key=lambda layout: layout[0].count(",")):
        needed = F.array(*(F.lit(path) for path in shape.split(",")))
        found = F.when(fingerprint(F.array_intersect(paths, needed)) == fingerprint(needed), _turns(record, sources)).otherwise(found)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(
        found,
        lambda t: F.struct(
            F.coalesce(F.try_element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )


def escaped(text: Column) -> Column:
    """Text without control strings: every ``<|`` gets one more bar, which no marker has."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Render each record's turns as one marked-up text with its loss mask.

    Adds ``formatted`` and ``loss_spans``, the ``[start, end)`` code-point
    ranges of the assistant texts in it, in order; both are null for a record
    of unknown layout. Every turn reads
    ``<|im_start|>role NEWLINE text<|im_end|> NEWLINE``. Control strings inside
    a text are escaped reversibly, and so are line breaks inside a role.
    Columns of ``records`` with one of the two names are replaced.
    """
    paths = records.withColumn("_paths", field_paths(F.col(record)))
    turned = paths.withColumn("_turns", canonical_turns(F.col(record), F.col("_paths")))
    pieces = turned.withColumn(
        "_turns",
        F.transform(
            "_turns",
            lambda t: F.struct(
                F.concat(F.lit(TURN_START), escaped(_one_line(t["role"])), F.lit("\n")).alias("head"),
                escaped(t["text"]).alias("text"),
                (t["role"] == "assistant").alias("loss"),
            ),
        ),
    )
    tail = F.lit(TURN_END + "\n")
    spans = F.aggregate(
        "_turns",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["text"]) + len(TURN_END) + 1).alias("at"),
            F.when(
                t["loss"],
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + F.length(t["head"])).alias("start"),
                        (done["at"] + F.length(t["head"]) + F.length(t["text"])).alias("end"),
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return (
        pieces.withColumn("formatted", F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], tail)), ""))
        .withColumn("loss_spans", spans)
        .drop("_paths", "_turns")
    )


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_back(role: Column) -> Column:
    lines = F.transform(F.split(role, r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return F.array_join(lines, "\\")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, ``array<struct<role, text>>``."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != ""),
        lambda x: F.struct(
            _role_back(unescaped(F.substring_index(F.substr(x, F.lit(len(TURN_START) + 1)), "\n", 1))).alias("role"),
            unescaped(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
        ),
    )


def messages_of(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """One record ``{"messages": [{"role", "content"}, ...]}`` per conversation of turn rows.

    Turns that share a number are ordered by role, then text; repeated rows
    all stay.
    """
    message = F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    listed = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), message.alias("message"))))
    return turns.groupBy(id).agg(
        F.to_variant_object(F.struct(F.transform(listed, lambda x: x["message"]).alias("messages"))).alias("record")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations of ``turns(conv_id, turn, role, text)`` and digest what the result says.

    All figures are read back from the formatted text and its loss mask:
    ``turns_sha256`` covers role, line feed, text, line feed of every turn, and
    ``loss_sha256`` the unescaped text under the mask.
    """
    done = format_chats(messages_of(turns, "conv_id", "turn", "role", "text")).withColumn("turns", read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(
        "loss_spans",
        lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    return done.withColumn("learned", F.array_join(masked, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
