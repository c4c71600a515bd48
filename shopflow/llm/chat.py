"""Formatting conversations of typed content parts into training text, and reading them back.

A turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line
feed.  Text that contains control strings is escaped with backslashes, so that
no content can end a turn, and unescaped on reading.  Images, audio and documents
become placeholders; what they refer to, and how many tokens each will take when
a model's encoder fills it in, is recorded beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
PART_TYPE = "struct<kind:string,text:string,ref:string,units:double>"

# Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    r"""Write ``\`` as ``\\`` and ``<|`` as ``<\|``; null as empty."""
    return F.coalesce(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")), F.lit(""))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """A content list of a single text part."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.cast("string").alias("ref"), null.cast("double").alias("units")))


def visit_parts(content: Column) -> Column:
    """All parts as one text: ``<|kind|>`` for an attachment, and escaped text for what stands between attachments.

    Neighbouring texts are joined before they are escaped, as a control string could be spread over them.
    A part of unknown or null kind is read as text.
    """

    def visit(so_far: Column, part: Column) -> Column:
        attached = F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))
        closed = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.struct(
            F.when(attached, closed).otherwise(so_far["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))).alias("text"),
        )

    return F.aggregate(content, F.struct(F.lit("").alias("done"), F.lit("").alias("text")), visit, lambda end: F.concat(end["done"], escape(end["text"])))


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; one unit where ``units`` is null."""
    each = F.element_at(F.create_map(*[F.lit(x) for kv in TOKENS_PER_UNIT.items() for x in kv]), part["kind"])
    return F.ceil(each * F.coalesce(part["units"], F.lit(1.0))).cast("long")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, content).

    Returns ``conv_id``; ``formatted``; ``loss_spans``, the byte ranges (start,
    length) of the contents of ``learn_from`` turns in the UTF-8 text; and
    ``attachments``, in order, with the kind, reference, token count and place
    (byte offset of its turn's content) of each.  Turns are ordered by ``turn``,
    nulls first, ties by role and content; repeated rows stay.  A null role is
    empty, null content too.  Rows with a null conv_id form a conversation.  A
    conversation's text is one value, so its turns do meet in one row.
    """
    content = F.coalesce(visit_parts(F.col("content")), F.lit(""))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    pieces = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(head, content, F.lit(END)).alias("piece"),
        F.octet_length(head).cast("long").alias("head_bytes"),
        F.octet_length(content).cast("long").alias("content_bytes"),
        F.filter("content", lambda p: p["kind"].isin(*TOKENS_PER_UNIT)).alias("attached"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("piece")).over(earlier), F.lit(0)) + F.col("head_bytes")
    placed = pieces.withColumn("start", start).select(
        "conv_id",
        F.struct(
            "start",
            "piece",
            F.when(F.col("role") == learn_from, F.struct("start", F.col("content_bytes").alias("length"))).alias("loss"),
            F.transform(
                "attached",
                lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), part_tokens(p).alias("tokens"), F.col("start").alias("place")),
            ).alias("attached"),
        ).alias("t"),
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("ts"))
        .select(
            "conv_id",
            F.array_join("ts.piece", "").alias("formatted"),
            F.array_compact("ts.loss").alias("loss_spans"),
            F.flatten(F.array_compact("ts.attached")).alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped; placeholders stay as they are."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    texts = F.transform(
        F.array(formatted.cast("binary")),
        lambda whole: F.transform(loss_spans, lambda s: unescape(F.substring(whole, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))),
    )
    return F.array_join(texts[0], "")
