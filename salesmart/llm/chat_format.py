"""Conversations as training text with a loss flag per segment.

A template says how turns are marked and which roles are trained on. Marks that occur inside a text
are escaped, so they can't be taken for the template's own, and the turns can be read back exactly.
A finite-state machine over the roles tells whether the turns follow each other as they should.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Order of roles: the state is the last role, "start" before the first turn.
TURNS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before the role, between role and text, and after the text; roles under the loss.

    Each mark has two characters or more and no backslash."""

    opening: str = "[INST]"
    middle: str = "[/INST]"
    closing: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: TURNS)
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with backslashes doubled and one put after the first character of every mark."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.opening, template.middle, template.closing):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: of a backslash pair one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _follow(template: ChatTemplate, roles: Column) -> Column:
    """State of the machine after all roles; "wrong" once a role can't follow."""
    moves = F.create_map(*[F.lit(x) for state, after in template.follows.items() for role in after for x in (f"{state}>{role}", role)])
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(">"), role)), F.lit("wrong")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): conv_id, segments and valid.

    segments holds (text, loss) in order; joined, their texts are the training text. loss is true
    for the texts of trained roles, not for marks. valid tells whether the roles followed the
    template's order and ended in a final one; other conversations are formatted all the same.
    Null roles and texts count as empty. Turns with equal numbers are ordered by role, then text,
    and repeated rows stay. Rows without a conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        segment(F.concat(F.lit(template.opening), escape(t.role, template), F.lit(template.middle)), F.lit(False)),
        segment(escape(t.text, template), t.role.isin(*template.trained)),
        segment(F.lit(template.closing), F.lit(False)),
    )
    return grouped.select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
        _follow(template, F.transform("turns", lambda t: t.role)).isin(*template.final).alias("valid"),
    )


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with its formatted text, the turns (role, text) read back from that text, and
    loss_text: all text under the loss."""
    quoted = lambda mark: re.sub(r"([^\w\s])", r"\\\1", mark)
    texts = F.transform("segments", lambda s: s.text)
    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    whole = formatted.withColumns({"formatted": F.array_join(texts, ""), "loss_text": F.array_join(learnt, "")})
    parts = F.split("formatted", quoted(template.closing))
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.split(F.substr(t, F.lit(len(template.opening) + 1)), quoted(template.middle)))
    return whole.withColumn("turns", F.transform(turns, lambda t: F.struct(unescape(F.get(t, F.lit(0))).alias("role"), unescape(F.get(t, F.lit(1))).alias("text"))))
