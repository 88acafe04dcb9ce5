"""Turn conversations into training text with a loss mask.

The roles of a conversation drive a finite-state machine that accepts or
rejects the order of its turns.  A declarative template turns every turn
into segments, each flagged as counting towards the training loss or not.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REJECT = "start", "reject"


@dataclass(frozen=True)
class Template:
    """How a turn is written, which roles are learnt, and which turn may follow which.

    The marks contain the names ``turn`` and ``/turn`` after ``<``.  Wherever
    a text has ``<``, any number of backslashes and such a name, one more
    backslash is put in, so that no text can imitate a mark and reading
    takes exactly one backslash out again.
    """

    open: tuple[str, str] = ("<turn ", ">\n")  # around the role
    close: str = "</turn>\n"
    learnt: tuple[str, ...] = ("assistant",)
    next: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


TEMPLATE = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def escape_role(role: Column) -> Column:
    """Roles are names, but must not end the opening mark whatever they hold."""
    return F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def valid_order(roles: Column, template: Template = TEMPLATE) -> Column:
    """Whether the machine, fed the roles in order, ends in a final state; its state is the last role accepted."""
    moves = F.create_map(*[F.lit(x) for state, roles_ in template.next.items()
                           for role in roles_ for x in (f"{state} {role}", role)])
    return F.aggregate(roles, F.lit(START), lambda state, role: F.coalesce(
        F.element_at(moves, F.concat_ws(" ", state, role)), F.lit(REJECT))).isin(*template.final)


def format_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", template: Template = TEMPLATE) -> DataFrame:
    """One row per conversation: ``segments`` (text, loss), ``formatted``, their concatenation, ``n_turns``, ``valid``.

    Turns are ordered by turn number, then role, then text; a missing
    number comes first.  Null roles and texts count as empty.  Conversations
    whose order of roles is wrong are formatted too and have ``valid`` false.
    A conversation becomes one row, so it must fit into one.
    """
    turns = df.select(F.col(id_col), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.open[0]), escape(escape_role(t["role"])), F.lit(template.open[1]))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (opening, F.lit(False)),
            (escape(t["text"]), t["role"].isin(*template.learnt)),
            (F.lit(template.close), F.lit(False)))])

    return grouped.select(
        id_col, F.size("turns").cast("bigint").alias("n_turns"), valid_order(F.col("turns.role"), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The turns (role, text) back from formatted text."""
    parts = F.split(formatted, template.close)
    begin = F.lit(len(template.open[0]) + 1)

    def turn(part: Column) -> Column:
        end = F.instr(part, template.open[1])
        return F.struct(
            unescape_role(unescape(F.substring(part, begin, end - begin))).alias("role"),
            unescape(F.substring(part, end + len(template.open[1]), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
