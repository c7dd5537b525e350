"""Chat records of any known layout as canonical turns, and turns as training text.

A record is a VARIANT: JSON read with parse_json, or typed columns passed through
to_variant_object.  The paths of its fields, hashed, are its fingerprint, which selects
how it is read; a new layout takes one more entry in LAYOUTS.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that steer common chat models, as head and rest; within texts a backslash parts the two.
CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """``turns`` lists the role and the text fields of each turn, or of each element of ``each``.

    A role is a word, or a field if it begins with $.  Records have all ``fields`` and may
    have the ``optional`` ones; turns whose fields are all absent are left out.
    """

    fields: tuple[str, ...]
    turns: tuple[tuple[str, ...], ...]
    optional: tuple[str, ...] = ()
    each: str = ""
    role_names: dict[str, str] = {}


LAYOUTS = (
    Layout(("role", "text"), (("$role", "text"),)),
    Layout(("role", "content"), (("$role", "content"),)),
    Layout(("messages[0].role", "messages[0].content"), (("$role", "content"),), each="messages"),
    Layout(("conversations[0].from", "conversations[0].value"), (("$from", "value"),), each="conversations",
           role_names={"human": "user", "gpt": "assistant"}),
    Layout(("instruction", "output"), (("system", "system"), ("user", "instruction", "input"), ("assistant", "output")),
           optional=("input", "system")),
    Layout(("prompt", "completion"), (("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout(("prompt", "response"), (("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(("question", "answer"), (("system", "system"), ("user", "question"), ("assistant", "answer")), optional=("system",)),
)
PATHS = sorted({path for layout in LAYOUTS for path in layout.fields + layout.optional})


def fingerprint(record: Column) -> Column:
    """Hash of the paths in PATHS that the record has, null or not; other fields do not count."""
    has = [F.when(F.try_variant_get(record, f"$.{path}", "variant").isNotNull(), path) for path in PATHS]
    return F.xxhash64(F.concat_ws(",", *has))


def fingerprints(layout: Layout) -> list[Column]:
    """The fingerprints of a layout, one for each choice of its optional fields."""
    return [F.xxhash64(F.lit(",".join(sorted(layout.fields + more))))
            for n in range(len(layout.optional) + 1) for more in combinations(layout.optional, n)]


def turns_of(record: Column, layout: Layout) -> Column:
    """The turns of a record as an array of (role, text)."""

    def read(item: Column) -> list[Column]:
        field = lambda name: F.try_variant_get(item, f"$.{name}", "string")
        turns = []
        for role, *texts in layout.turns:
            found = F.lit(role)
            if role.startswith("$"):
                found = reduce(lambda c, name: F.when(field(role[1:]) == name, layout.role_names[name]).otherwise(c),
                               layout.role_names, field(role[1:]))
            turn = F.struct(F.coalesce(found, F.lit("")).alias("role"), F.concat_ws("\n\n", *(
                F.nullif(field(t), F.lit("")) for t in texts)).alias("text"))
            given = reduce(Column.__or__, (F.try_variant_get(item, f"$.{t}", "variant").isNotNull() for t in texts))
            turns.append(turn if role.startswith("$") else F.when(given, turn))
        return turns

    if layout.each:
        items = F.try_variant_get(record, f"$.{layout.each}", "array<variant>")
        return F.transform(items, lambda item: read(item)[0])
    return F.array_compact(F.array(*read(record)))


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id, turn, part, role and text of every turn in ``records`` (conv_id, turn, record).

    ``turn`` orders the records of a conversation and ``part`` the turns of one record,
    from 0.  Null roles and texts are empty.  A record without a known layout, a null one
    included, gives one row with a null part, role and text, so that none gets lost
    unseen.  Repeated rows stay; further columns are not read.
    """
    print_ = F.col("fingerprint")
    staged = records.select("conv_id", "turn", "record", fingerprint(F.col("record")).alias("fingerprint"))
    turns = F.coalesce(*(F.when(print_.isin(*fingerprints(layout)), turns_of(F.col("record"), layout)) for layout in LAYOUTS))
    return (staged.select("conv_id", "turn", turns.alias("turns"))
            .select("conv_id", "turn", F.posexplode_outer("turns").alias("part", "t"))
            .select("conv_id", "turn", "part", "t.role", "t.text"))


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def role_line(role: Column) -> Column:
    """``role`` as one line: line feeds are written <br>, and <br> itself takes a backslash."""
    return escaped(F.replace(F.regexp_replace(role, r"<(\\*)br>", r"<\\$1br>"), F.lit("\n"), F.lit("<br>")))


def role_of(line: Column) -> Column:
    """What ``role_line`` was given."""
    return F.regexp_replace(F.replace(unescaped(line), F.lit("<br>"), F.lit("\n")), r"<\\(\\*)br>", "<$1br>")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id and ``segments`` of each conversation: its training text in parts (text, loss).

    The segments' texts joined are the formatted conversation; the loss counts where
    ``loss`` is true, which is in the texts of assistants.  Turns are in order of turn and
    part, ties by role and text, null turns first; rows without a part are left out.  A
    conversation must fit in a task, as its text is one value.
    """
    body = F.struct("turn", "part", "role", "text")
    whole = turns.filter("part is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(body)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(START), role_line(t["role"]), F.lit("\n")), F.lit(False)),
                       part(escaped(t["text"]), t["role"] == TRAINED_ROLE), part(F.lit(END), F.lit(False)))

    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(chats: DataFrame) -> DataFrame:
    """conv_id, formatted text, turns (role, text) and trained text, read back from ``format_chats``."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    whole = chats.select("conv_id", text.alias("formatted"), F.array_join(loss, "").alias("trained"))
    # Each part starts with START; the last one, after the last END, is empty.
    parts = F.filter(F.split("formatted", END.replace("|", r"\|")), lambda p: p != "")

    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(role_of(F.substr(line, F.lit(len(START) + 1))).alias("role"),
                        unescaped(F.substr(part, F.length(line) + 2)).alias("text"))

    return whole.select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), "trained")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations kept as rows (conv_id, turn, role, text) and digest what reads back.

    Returns conv_id, n_turns, turns_sha256 (of each role and text, a line feed after
    both), loss_chars, loss_sha256 and formatted_chars.
    """
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    read = read_chats(format_chats(canonical_turns(records)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
