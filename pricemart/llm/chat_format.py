"""Format conversations of typed content parts as training text with a loss mask.

The template marks turns by control strings. Every control string of the template, and of
other common chat formats, begins with ``<`` or ``[``. In what users and assistants say, both
characters get a backslash after them, so nothing in a text can pass for a control string,
and taking the backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

#: How much of an attachment one token stands for: pixels, milliseconds or characters.
UNITS_PER_TOKEN = {"image": 784, "audio": 40, "document": 4}

#: Stands for attachments of further kinds, whose names could equal a control string.
OTHER = "<|file|>"

#: The type of a turn's content.
PARTS = "array<struct<kind:string,text:string,ref:string,size:bigint>>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("[\\"), F.lit("[")), F.lit("<\\"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """The content of a turn that is text alone; null counts as empty."""
    part = F.struct(F.lit("text"), F.coalesce(text, F.lit("")), F.lit(None).cast("string"), F.lit(None).cast("bigint"))
    return F.array(part).cast(PARTS)


def _visit(part: Column) -> Column:
    """What stands in the formatted text for one part."""
    known = part["kind"].isin(*UNITS_PER_TOKEN)
    marker = F.when(known, F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(F.lit(OTHER))
    return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(marker)


def _tokens(part: Column) -> Column:
    units = F.lit(1)
    for kind, size in UNITS_PER_TOKEN.items():
        units = F.when(part["kind"] == kind, size).otherwise(units)
    return F.greatest(F.lit(1), F.ceil(F.coalesce(part["size"], F.lit(0)) / units)).cast("long")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Join each conversation's turns into one text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (of type PARTS). Returns per
    conversation ``formatted``; ``loss_spans`` (``start`` from 0 and ``length``, in code
    points) for what the role ``learn_from`` says; ``attachments`` (kind, reference and
    expanded tokens) in the order of their placeholders; and ``attachment_tokens``.

    Turns of equal number follow by role, then content. Null roles, parts and texts count as
    empty. Rows with a null ``conv_id`` form one conversation. Further columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    role = F.coalesce(F.col("role"), F.lit(""))
    files = F.transform(
        F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), files.alias("files"), F.array_join(F.transform(parts, _visit), "").alias("body")
    )
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY)))
    rows = rows.withColumn("said", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.col("files").cast("string"))
    rows = rows.withColumns({"place": F.row_number().over(order), "upto": F.sum(F.length("said").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    span = F.struct((F.col("upto") - F.length("said") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    rows = rows.withColumn("span", F.when(F.col("role") == learn_from, span))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "said", "span", "files"))).alias("all"))
    files = F.flatten(F.col("all.files"))
    return chats.select(
        "conv_id",
        F.array_join(F.col("all.said"), "").alias("formatted"),
        F.filter(F.col("all.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        files.alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda total, f: total + f["tokens"]).alias("attachment_tokens"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """Restore from formatted text what was said: ``turns`` (role, text) and ``learned``.

    Placeholders stay in the texts. ``learned`` is all text under the loss mask, joined.
    """
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), F.lit(2), F.greatest(F.size(F.split("formatted", r"<\|turn\|>")) - 1, F.lit(0)))
    turns = F.transform(
        pieces,
        lambda piece: F.struct(
            unescaped(F.substring_index(piece, BODY, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(piece, BODY, -1), END, 1)).alias("text"),
        ),
    )
    spans = F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumns({"turns": turns, "learned": F.array_join(spans, "")})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what
    can be read back, to compare it with the source.

    ``turns_sha256`` is over role, line break, text, line break of every turn;
    ``loss_sha256`` over all text under the loss mask.
    """
    chats = read_back(format_chats(turns.withColumn("parts", text_parts(F.col("text")))))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
