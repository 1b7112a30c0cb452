"""Format conversations with typed content parts as training texts.

A message is a list of parts. One visit flattens them in order: text is
escaped, and an image, audio or document part becomes a placeholder whose
reference and expanded number of tokens are recorded. Only built-in Spark
functions are used.

Every mark of the template begins with ``<|`` and ends with ``|>``. Inside texts,
types and roles a ``<`` that could begin a mark is written ``<.``, also at the end
of a part, where the next part could complete it. So no texts, however they are
divided into parts, can be taken for a mark, and the output reads back exactly.

Messages are ordered by turn, then by role and content where turns are equal;
repeated rows are repeated messages. A null text, role or list of parts is
empty, a part of an unknown type is kept as a placeholder without tokens, and
an empty table gives no rows. A conversation is one text and so has to fit
into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

# Tokens that a placeholder stands for: for each image tile, second of audio and page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}

PART = "struct<type:string,text:string,reference:string,units:double>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|.]|\z)", "<.")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<."), F.lit("<"))


def escape_type(kind: Column) -> Column:
    """The type of a placeholder, which must not end the placeholder's mark."""
    return F.regexp_replace(escape(kind), r"\|(?=[>.]|\z)", "|.")


def text_part(text: Column) -> Column:
    """A list of parts that holds one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("reference"), none.alias("units"))).cast(f"array<{PART}>")


def piece(text: Column, learned: Column = None, part: Column = None, tokens: Column = None) -> Column:
    """A stretch of output: whether it is learned, and the attachment that it stands for."""
    none = F.lit(None)
    return F.struct(
        text.alias("text"),
        (F.lit(False) if learned is None else learned).alias("learned"),
        (none if part is None else part["type"]).cast("string").alias("type"),
        (none if part is None else part["reference"]).cast("string").alias("reference"),
        (none if tokens is None else tokens).cast("long").alias("tokens"),
    )


def visit(part: Column, learned: Column) -> Column:
    """The output of one content part."""
    per_unit = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair)), F.coalesce(part["type"], F.lit(""))), F.lit(0.0))
    tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * per_unit)
    placeholder = F.concat(F.lit("<|part:"), escape_type(part["type"]), F.lit("|>"))
    return F.when(part["type"] == "text", piece(escape(part["text"]), learned)).otherwise(piece(placeholder, None, part, tokens))


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, parts).

    Returns ``conv_id``, the ``formatted`` text, ``loss`` (start and length in
    characters of each text to learn from) and ``attachments`` (type,
    reference, start and tokens of each placeholder).
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def of_turn(turn: Column) -> Column:
        learned = F.coalesce(turn["role"] == learned_role, F.lit(False))
        head = piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY)))
        parts = F.transform(F.coalesce(turn["parts"], F.array().cast(f"array<{PART}>")), lambda part: visit(part, learned))
        return F.concat(F.array(head), parts, F.array(piece(F.lit(END))))

    pieces = turns.select("conv_id", F.flatten(F.transform("turns", of_turn)).alias("pieces"))
    none_yet = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate("pieces", none_yet, lambda s, p: F.struct((s["at"] + F.char_length(p["text"])).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])
    placed = pieces.withColumn("placed", F.arrays_zip("pieces", starts.alias("start")))
    loss = F.transform(F.filter("placed", lambda p: p["pieces"]["learned"]), lambda p: F.struct(p["start"].alias("start"), F.char_length(p["pieces"]["text"]).alias("length")))
    attached = F.transform(F.filter("placed", lambda p: p["pieces"]["tokens"].isNotNull()), lambda p: F.struct(p["pieces"]["type"].alias("type"), p["pieces"]["reference"].alias("reference"), p["start"].alias("start"), p["pieces"]["tokens"].alias("tokens")))
    return placed.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), loss.alias("loss"), attached.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders are left out of the text."""
    written = F.split(formatted, r"<\|turn\|>")

    def turn(written: Column) -> Column:
        role = F.substring_index(written, BODY, 1)
        body = F.substr(written, F.char_length(role) + len(BODY) + 1, F.char_length(written) - F.char_length(role) - len(BODY) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(F.regexp_replace(body, r"<\|part:(?:[^|]|\|(?!>))*\|>", "")).alias("text"))

    return F.transform(F.slice(written, 2, F.size(written)), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"]))), "")
