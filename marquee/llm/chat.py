"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context,
and only that reply is trainable. A turn is written as

    <|turn|>role<|text|>text<|end|>

Strings inside a role or text that this or another common template would read as control
strings get a backslash after their first character; those that have one get one more, so
taking one off restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: After "<" or "[": the rest of <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL = r"(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + CONTROL, "$1$2$3")


def prefix_examples(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """One row per assistant turn: ``id_col, target, last, text, loss_start, loss_end``.

    ``target`` counts the conversation's turns from 0, ``text`` holds the context and the
    reply, and the loss covers its characters from ``loss_start`` to before ``loss_end``. A
    conversation that doesn't end with a reply has one more row with all its turns and an
    empty loss span, so ``last`` marks a row that holds the whole conversation. Turns go by
    number, then role and text, null first; repeated rows are turns of their own. Null roles
    and texts count as empty; null ids are one conversation. The text written for a
    conversation grows with the square of its number of turns.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = conversations.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    count = F.size("turns")
    rows = whole.select("id", written.alias("written"), F.posexplode("turns").alias("target", "turn"), count.alias("n"))
    is_reply = F.coalesce(F.col("turn.role") == target_role, F.lit(False))
    text = F.array_join(F.slice("written", F.lit(1), F.col("target") + 1), "")
    end = F.length("text") - len(END)
    return (rows.where(is_reply | (F.col("target") == F.col("n") - 1))
            .select("id", "target", (F.col("target") == F.col("n") - 1).alias("last"), text.alias("text"),
                    F.when(is_reply, F.length(escape(F.col("turn.text")))).otherwise(0).alias("reply"))
            .select(F.col("id").alias(id_col), "target", "last", "text", (end - F.col("reply")).alias("loss_start"),
                    end.alias("loss_end")))


def read_back(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The conversations as the formatted examples hold them, one row each.

    Returns ``id_col, turns`` (roles and texts), ``loss_text`` (all trainable text in order)
    and ``formatted_chars`` (characters of all the conversation's examples).
    """
    parts = F.slice(F.split("text", r"<\|turn\|>"), 2, 2 ** 30)
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text")))
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    losses = F.sort_array(F.collect_list(F.struct("target", loss.alias("text"))))
    return (examples.groupBy(id_col)
            .agg(F.max(F.when(F.col("last"), turns)).alias("turns"), losses.alias("losses"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select(id_col, "turns", F.array_join(F.transform("losses", lambda x: x["text"]), "").alias("loss_text"),
                    "formatted_chars"))


def formatting_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give each one's digests for comparison."""
    found = read_back(prefix_examples(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.col("formatted_chars").cast("long"))
