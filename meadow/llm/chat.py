"""Write conversations in the text form that chat models are trained on.

A turn has typed parts: text, images, audio and documents. Each part is visited
in order. Text is written with the template's control strings escaped, every
other part as a numbered placeholder, with its reference and the number of tokens
that it takes in the model recorded beside the text. The form can be read back
without loss, and a mask marks what the assistant said.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format and the token cost of attachments.

    ``reserved`` are strings that a tokenizer would read as control tokens. They and
    the template's own marks are escaped in texts by backslashes after their first
    character. No control string may hold a backslash, or start within another.
    """

    begin: str = "<s>"
    role_end: str = "[/ROLE]"
    end: str = "</s>"
    part: str = "[PART:"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    patch: int = 14
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def _pattern(self) -> tuple[str, str]:
        strings = sorted({self.begin, self.role_end, self.end, self.part, *self.reserved})
        first = "".join(sorted({re.escape(s[0]) for s in strings}))
        rest = "|".join(re.escape(s[1:]) for s in strings)
        return first, rest

    def escape(self, text: Column) -> Column:
        first, rest = self._pattern()
        return F.regexp_replace(text, rf"([{first}])(\\*)(?={rest})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        first, rest = self._pattern()
        return F.regexp_replace(text, rf"([{first}])\\(\\*)(?={rest})", r"$1$2")


def _attachment_tokens(part: Column, template: ChatTemplate) -> dict[str, Column]:
    """Tokens that each type of attachment takes in the model."""

    def patches(side: str) -> Column:
        return F.ceil(F.coalesce(part[side], F.lit(0)) / template.patch)

    return {
        "image": patches("width") * patches("height"),
        "audio": F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * template.tokens_per_second),
        "document": F.coalesce(part["pages"], F.lit(0)) * template.tokens_per_page,
    }


def visit_part(part: Column, position: Column, template: ChatTemplate) -> Column:
    """What a part adds to its turn: its text or placeholder, its reference and its tokens.

    Parts of an unknown type are attachments that take no tokens. A part without a
    type is text.
    """
    kind = F.coalesce(part["type"], F.lit("text"))
    tokens = F.lit(0).cast("long")
    for name, count in _attachment_tokens(part, template).items():
        tokens = F.when(kind == name, count.cast("long")).otherwise(tokens)
    placeholder = F.concat(F.lit(template.part), position.cast("string"), F.lit("]"))
    return F.struct(
        kind.alias("type"),
        F.when(kind == "text", F.coalesce(part["text"], F.lit(""))).otherwise(placeholder).alias("written"),
        part["ref"].alias("ref"),
        tokens.alias("tokens"),
    )


def written_parts(visited: Column, template: ChatTemplate) -> Column:
    """The visited parts as one text, with control strings escaped.

    Neighbouring texts are joined before they are escaped, as a control string may be
    spread over several of them.
    """

    def add(so_far: Column, part: Column) -> Column:
        longer = F.struct(so_far["done"].alias("done"), F.concat(so_far["open"], part["written"]).alias("open"))
        done = F.concat(so_far["done"], template.escape(so_far["open"]), part["written"])
        return F.when(part["type"] == "text", longer).otherwise(F.struct(done.alias("done"), F.lit("").alias("open")))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(visited, nothing, add, lambda parts: F.concat(parts["done"], template.escape(parts["open"])))


def text_part(text: Column) -> Column:
    """Parts of a turn that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>"
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation, from ``conv_id``, ``turn``, ``role`` and ``text`` or ``parts``.

    ``parts`` has the type ``PARTS``; without that column each turn is its ``text``.
    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and end of
    what the model learns to say, in UTF-8 bytes of ``formatted``) and
    ``attachments`` (turn number, part number, type, ref and tokens of each).

    Turns are ordered by ``turn``, then role and text; turns without a number come
    first. Null roles and texts count as empty, repeated rows are turns of their
    own, and all turns without a ``conv_id`` form one conversation.
    """
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", text_part(F.col("text")))
        missing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
        turns = turns.withColumn(
            "parts",
            F.transform("parts", lambda p: F.struct(p["type"], p["text"], *[F.lit(None).cast(t).alias(n) for n, t in missing.items()])),
        )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
        .withColumn("visited", F.transform("parts", lambda part, i: visit_part(part, i, template)))
        .select(
            "conv_id", "turn", "role",
            F.coalesce(written_parts(F.col("visited"), template), F.lit("")).alias("content"),
            F.expr("filter(visited, p -> p.type <> 'text')").alias("attached"),
        )
        .withColumn("head", F.concat(F.lit(template.begin), template.escape(F.col("role")), F.lit(template.role_end)))
        .withColumn("n", F.row_number().over(order) - 1)
        .withColumn("size", (F.octet_length("head") + F.octet_length("content") + len(template.end.encode())).cast("long"))
        .withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(template.end.encode()))
    )
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "role", "head", "content", "end", "attached"))).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(template.end))), "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["role"].isin(*template.loss_roles)),
                lambda t: F.struct((t["end"] - F.octet_length(t["content"])).alias("start"), t["end"].alias("end")),
            ).alias("loss_spans"),
            F.flatten(
                F.transform("turns", lambda t: F.transform(t["attached"], lambda a: F.struct(t["n"].alias("turn"), a["written"].alias("placeholder"), a["type"], a["ref"], a["tokens"])))
            ).alias("attachments"),
        )
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Role and text of each turn of a formatted conversation, in order."""
    turns = F.split(formatted, re.escape(template.end))
    head = len(template.begin)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            template.unescape(F.substring_index(t, template.role_end, 1).substr(F.lit(head + 1), F.length(t))).alias("role"),
            template.unescape(F.substring(t, F.instr(t, template.role_end) + len(template.role_end), F.length(t))).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, one turn after the other."""
    data = formatted.cast("binary")
    return F.array_join(
        F.transform(
            spans,
            lambda s: template.unescape(F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string")),
        ),
        "",
    )
