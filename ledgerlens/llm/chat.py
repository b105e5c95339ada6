r"""Format conversations as training text that can be read back exactly.

A turn is rendered as::

    ### role:
    text
    </turn>

Every turn is rendered as it is and parsed again.  Where the parser does not
recover the same role and text, because the text holds ``###`` or ``</turn>``,
each of these gets a backslash in front, which reading removes again.  A text
that already has backslashes there gets one more.  Only built-in functions are
used.
"""

from __future__ import annotations

from pyspark.sql import functions as F

MARK, ROLE_END, TURN_END = "###", ":\n", "\n</turn>\n"
HEAD = MARK + " "
# A longer run of # is one control string, so that one backslash covers it.
_CONTROL = r"(#{3,}|</turn>)"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text):
    """Put a backslash before every control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text):
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1")


def render_turns(conversations):
    """conv_id, turn and the rendered parts (head, body) of every row; null roles and texts count as empty."""
    role = F.url_encode(F.coalesce("role", F.lit("")))
    text = F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(HEAD), role, F.lit(ROLE_END))
    recovered = parse_turns(F.concat(head, text, F.lit(TURN_END)))
    same = recovered == F.array(F.struct(F.coalesce("role", F.lit("")).alias("role"), text.alias("text")))
    return conversations.select(
        "conv_id", "turn", head.alias("head"),
        F.when(same, text).otherwise(escape(text)).alias("body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))


def format_conversations(conversations):
    """One row per conversation: conv_id and segments (text, learned), which joined are the training text.

    Rows are ordered by turn, equal turns by role and text; repeated rows stay.
    ``learned`` marks what a training loss covers: the assistant's texts.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "head", "body", "learned")))
    segments = F.transform("turns", lambda t: F.array(
        F.struct(t["head"].alias("text"), F.lit(False).alias("learned")),
        F.struct(t["body"].alias("text"), t["learned"].alias("learned")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("learned"))))
    return (render_turns(conversations).groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(segments).alias("segments")))


def joined(segments):
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(text):
    """The turns (role, text) of a formatted conversation.

    A turn begins at each ``###`` and ends at the next ``</turn>``, unless a backslash is in front.
    """
    def parse(turn):
        role = F.substring_index(turn, ROLE_END, 1)
        rest = F.substr(turn, F.length(role) + F.lit(len(ROLE_END) + 1))
        body = F.split(rest, r"(?<!\\)</turn>", 2)[0]
        return F.struct(F.url_decode(F.substr(role, F.lit(2))).alias("role"),
                        unescape(F.substr(body, F.lit(1), F.length(body) - 1)).alias("text"))

    turns = F.split(text, r"(?<![\\#])" + MARK)
    return F.transform(F.slice(turns, 2, F.size(turns)), parse)


def formatted_digest(formatted):
    """What reading back finds in each formatted conversation, as counts and digests.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (the learned texts), formatted_chars.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", joined("segments").alias("whole"), learned.alias("learned")).select(
        "*", parse_turns(F.col("whole")).alias("turns"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
