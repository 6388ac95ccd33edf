"""Chat formatting with typed content parts, in DataFrame functions only.

A message is a list of parts: text, image, audio or document.  Each part is
visited in order and becomes text: text parts as they are, the others as a
numbered placeholder.  Attachments are listed with the reference they came with
and the number of tokens they take up once a model expands them.

A turn is written as ``<|im_start|>role``, a line break, its content and
``<|im_end|>``.  Control strings inside roles and texts are escaped by one more
exclamation mark between ``<`` and ``|``, so reading back gives the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
#: Pixels a side of an image patch that takes one token; tokens a second of
#: sound; tokens a page of a document.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1000


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a message that is just a text."""
    return F.array(F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", text))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _expanded(part: Column) -> Column:
    image = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return F.coalesce(
        F.when(part["type"] == "image", image)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * PER_SECOND))
        .when(part["type"] == "document", part["pages"] * PER_PAGE),
        F.lit(0),
    ).cast("long")


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row for each conversation: ``formatted``, ``n_turns``, ``attachments``
    (place, type, uri and tokens, in order) and ``attachment_tokens``.

    ``messages`` has a row a turn with ``role`` and ``parts``, an array of `PART`.
    Turns without a number come first; equal numbers are ordered by role and
    content, and repeated rows are repeated turns.  Null roles, texts and parts
    count as empty, and parts of unknown type as placeholders of that type with
    no tokens.  Rows without a conversation key form one conversation.
    """
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    ordered = messages.groupBy(conversation).agg(
        F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")))).alias("turns")
    )
    placed = ordered.withColumn("_media", F.filter(F.flatten("turns.parts"), lambda p: ~_is_text(p)))

    def before(i: Column) -> Column:
        """Attachments in the turns before this one."""
        return F.size(F.filter(F.flatten(F.slice("turns", 1, i)["parts"]), lambda p: ~_is_text(p)))

    def visit(message: Column, i: Column) -> Column:
        def of_part(p: Column, k: Column) -> Column:
            number = before(i) + F.size(F.filter(F.slice(message["parts"], 1, k + 1), lambda x: ~_is_text(x)))
            mark = F.concat(F.lit("<|"), F.regexp_replace(p["type"], r"\W", "_"), F.lit("_"), number.cast("string"), F.lit("|>"))
            return F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(mark)

        # Counting attachments is only worth while where there are any.
        plain = F.transform(message["parts"], lambda p: escape(F.coalesce(p["text"], F.lit(""))))
        content = F.when(F.size("_media") == 0, plain).otherwise(F.transform(message["parts"], of_part))
        role = F.replace(escape(message["role"]), F.lit("\n"), F.lit("<|line|>"))
        return F.concat(F.lit(START), role, F.lit("\n"), F.array_join(content, ""), F.lit(END))

    attachments = F.transform(
        "_media",
        lambda p, i: F.struct((i + 1).alias("place"), p["type"].alias("type"), p["uri"].alias("uri"), _expanded(p).alias("tokens")),
    )
    return placed.select(
        conversation,
        F.array_join(F.transform("turns", visit), "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda s, a: s + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation, unescaped."""

    def read(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.replace(F.substring(piece, F.lit(1), line - 1), F.lit("<|line|>"), F.lit("\n"))
        text = F.substring(piece, line + 1, F.length(piece) - line - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), read)


def chat_digests(chats: DataFrame, conversation: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """What a reader of the formatted text finds: digests of all turns and of the
    text under the loss mask, which is what the role ``learn`` says."""
    read = chats.select(conversation, "n_turns", "formatted", read_turns(F.col("formatted")).alias("read"))
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("read", lambda t: t["role"] == learn), lambda t: t["text"]), "")
    return read.select(
        conversation,
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
