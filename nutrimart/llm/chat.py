"""Format conversations for chat training from a declarative template.

A finite-state machine over roles says which role may follow which. Every turn becomes three text
segments, each with a flag that says whether the model is trained on it. Control strings inside a
text are escaped, so a formatted conversation can always be read back turn by turn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _roles() -> Mapping[str, Sequence[str]]:
    return {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which ("" is the start), and which are learnt.

    Every mark that holds a control string must contain ``<|``: that is what gets escaped in texts.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    next_roles: Mapping[str, Sequence[str]] = field(default_factory=_roles)
    learnt_roles: Sequence[str] = ("assistant",)


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, after any backslashes that are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; segments, an array of (text, loss) whose texts joined make the formatted
    conversation; and order_ok, whether the roles follow the template. Out-of-order conversations are
    formatted too, so the caller decides. Turns are ordered by number, then role and text, with
    missing numbers last; repeated rows are repeated turns. A null role or text is empty. Rows
    without a conv_id form one conversation. A conversation is gathered whole, as it becomes one text.
    """
    rows = F.struct(F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.url_encode(turn["role"]), F.lit("\n"))
        learnt = turn["role"].isin(*template.learnt_roles)
        parts = ((head, F.lit(False)), (escape(turn["text"]), learnt), (F.lit(template.turn_end + "\n"), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, following in template.next_roles.items():
            allowed = allowed | ((state["role"] == role) & turn["role"].isin(*following))
        return F.struct(turn["role"].alias("role"), (state["ok"] & allowed).alias("ok"))

    start = F.struct(F.lit("").alias("role"), F.lit(True).alias("ok"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", start, step, lambda state: state["ok"]).alias("order_ok"),
    )


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns (role, text) of a formatted conversation, found by the template's marks alone."""
    quoted = [F.lit(rf"(?s)\Q{template.turn_start}\E([^\n]*)\n(.*?)\Q{template.turn_end}\E\n")]
    roles, texts = (F.regexp_extract_all(formatted, quoted[0], F.lit(group)) for group in (1, 2))
    return F.transform(
        F.arrays_zip(roles.alias("role"), texts.alias("text")),
        lambda turn: F.struct(F.url_decode(turn["role"]).alias("role"), unescape(turn["text"]).alias("text")),
    )


def digest(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Check sums of formatted conversations, taken from what reading them back gives.

    turns_sha256 covers each turn's role and text, both followed by a line break; loss_chars and
    loss_sha256 cover the text that the model is trained on, unescaped.
    """
    joined = conversations.withColumn("formatted", F.array_join("segments.text", ""))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = joined.withColumn("turns", read_back(F.col("formatted"), template)).withColumn("learnt", F.array_join(learnt, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "order_ok",
    )
