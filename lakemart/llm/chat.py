"""Formatting conversations of text, images, audio and documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

PARTS = "array<struct<type:string,text:string,ref:string,size:long>>"
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 700}


def escaped(text: Column) -> Column:
    """Text in which no control string can occur, as none has a backslash after its "<"."""
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A turn's parts if it is a single text."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.cast("string").alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size"))).cast(PARTS)


def _visited(part: Column) -> Column:
    """What a part becomes in its turn: its text, or a placeholder of its type."""
    return F.when(part["type"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(part["type"], F.lit("unknown")), r"\W", "_"),
                 F.lit("|>")))


def _tokens(part: Column) -> Column:
    """How many tokens a placeholder expands to."""
    each = F.coalesce(*(F.when(part["type"] == kind, n) for kind, n in UNIT_TOKENS.items()), F.lit(1))
    return F.coalesce(part["size"], F.lit(1)) * each


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    parts: str = "parts", learn_from: str = "assistant",
) -> DataFrame:
    """Write each conversation as one training text, and mark what to learn from.

    ``turns`` has a row for each turn, whose typed ``parts`` (see ``PARTS``) are
    visited in order: texts are escaped, and an image, a sound or a document leaves a
    placeholder. Returns a row for each conversation:

    - ``segments``: structs of ``text`` and ``loss``. The formatted conversation is
      their texts joined; ``loss`` marks the contents of turns by ``learn_from``.
    - ``attachments``: for each placeholder, in order, its turn's place in the
      conversation and its own in the turn, its type, reference and token count.
    - ``expanded_tokens``: the tokens of all attachments together.

    Turns are ordered by their number, null first, and ties by role and content.
    Repeated rows are turns of their own. A null conversation id is an id like any
    other; null roles, texts and part lists count as empty. Other columns are not used.
    """
    parts_of = F.coalesce(F.col(parts).cast(PARTS), F.array().cast(PARTS))
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.array_join(F.transform(parts_of, _visited), "").alias("body"),
        F.filter(F.transform(parts_of, lambda x, i: F.struct(
            i.alias("part"), x["type"].alias("type"), x["ref"].alias("ref"),
            _tokens(x).alias("tokens"))), lambda x: ~x["type"].eqNullSafe("text")).alias("attached"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), escaped(t["role"]), F.lit(SEPARATOR)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), (t["role"] == learn_from).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    attachments = F.flatten(F.transform("turns", lambda t, i: F.transform(
        t["attached"], lambda a: F.struct(
            i.alias("turn"), *(a[x].alias(x) for x in ("part", "type", "ref", "tokens"))))))
    return rows.groupBy("conversation").agg(ordered.alias("turns")).select(
        F.col("conversation").alias(conversation), segments.alias("segments"),
        attachments.alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate(
        "attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation, to be tokenised."""
    return F.array_join(segments["text"], "")


def learned(segments: Column) -> Column:
    """The text that the loss is taken over, as it was before escaping."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def parsed(text: Column) -> Column:
    """The turns of a formatted conversation: structs of ``role`` and ``text``."""
    turns = F.split(text, rf"\Q{END}\E", -1)
    halves = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(
        F.substr(t, F.lit(len(START) + 1)), rf"\Q{SEPARATOR}\E", 2))
    return F.transform(halves, lambda t: F.struct(
        unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def conversation_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Fingerprints of formatted conversations, read back from their texts.

    Returns the number of turns and a digest of their roles and texts, the length and
    digest of the text to learn from, and the length of the whole.
    """
    whole = chats.select(conversation, formatted(F.col("segments")).alias("whole"),
                         learned(F.col("segments")).alias("learned"))
    turns = whole.select("*", parsed(F.col("whole")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        conversation, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
