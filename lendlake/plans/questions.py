"""Jobs over the log of analyst questions: checks, activity, history, intents, parameters, context.

Repeated sends are handled without windows over the repeats: rows are counted
per (session, turn, text) first, so even a message sent a very large number of
times is one aggregated row before anything is ordered.  Earlier turns of a
session come from a range-partitioned sort, so a very long session is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import text as T
from lendlake.operators.sequence import last_before, previous_values
from lendlake.sources.tables import read_raw

DEFAULT_SESSION = "default"
MAX_MESSAGE_LENGTH = 2000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "chat_messages")


def session_id() -> F.Column:
    return F.coalesce(F.col("SESSION_ID"), F.lit(DEFAULT_SESSION))


def message_status(trimmed_length: F.Column) -> F.Column:
    return (F.when(trimmed_length == 0, "blank")
            .when(trimmed_length > MAX_MESSAGE_LENGTH, "too_long")
            .otherwise("ok"))


def message_checks_frame(log: DataFrame) -> DataFrame:
    """One row per message: session, turn, trimmed length, status and whether it repeats an earlier send.

    Among k identical sends (same session, turn and text) exactly k - 1 are marked repeated: every row
    gets a row id, the smallest id per group comes from an aggregate combined map-side, and only the
    row holding it is not a repeat.  A group of copies of any size is never gathered into one row or
    one task (AQE splits a skewed key on the join back).
    """
    keyed = log.select(
        session_id().alias("session_id"), F.col("TURN").alias("turn"), "MESSAGE",
        F.monotonically_increasing_id().alias("_id"),
    )
    firsts = keyed.groupBy("session_id", "turn", "MESSAGE").agg(F.min("_id").alias("_first")).select(
        F.col("session_id").alias("_s"), F.col("turn").alias("_t"), F.col("MESSAGE").alias("_m"), "_first")
    same = (F.col("session_id").eqNullSafe(F.col("_s")) & F.col("turn").eqNullSafe(F.col("_t"))
            & F.col("MESSAGE").eqNullSafe(F.col("_m")))
    joined = keyed.join(firsts, same)
    length = F.length(T.trim_unicode(F.col("MESSAGE"))).cast("int")
    return joined.select(
        "session_id", "turn", length.alias("trimmed_length"), message_status(length).alias("status"),
        (F.col("_id") != F.col("_first")).alias("repeated"),
    )


def message_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_checks_frame(_messages(spark, data_dir))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: messages, distinct turns, blank messages, first and last message time."""
    log = _messages(spark, data_dir)
    blank = F.length(T.trim_unicode(F.col("MESSAGE"))) == 0
    return log.groupBy(session_id().alias("session_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("TURN").alias("distinct_turns"),
        F.count(F.when(blank, 1)).alias("blank_messages"),
        F.min("SENT_AT").alias("first_at"),
        F.max("SENT_AT").alias("last_at"),
    ).orderBy("session_id")


def conversation_history_frame(log: DataFrame, keep: int = 5, show: int = 3) -> DataFrame:
    """Per message: the up-to-`keep` earlier messages of its session (oldest first), and the last `show` of them.

    Order within a session is (turn, sent_at, message).  The preceding messages come from
    `previous_values`, which spreads a long session over many tasks instead of one.
    """
    rows = log.filter(F.col("SESSION_ID").isNotNull()).distinct()
    with_kept = previous_values(rows, "SESSION_ID", ["TURN", "SENT_AT", "MESSAGE"], "MESSAGE", keep, "kept")
    shown = F.slice("kept", F.greatest(F.size("kept") - show + 1, F.lit(1)), show)
    return with_kept.select(
        F.col("SESSION_ID").alias("session_id"), F.col("TURN").alias("turn"), F.col("SENT_AT").alias("sent_at"),
        "kept", F.when(F.size("kept") == 0, F.col("kept")).otherwise(shown).alias("shown"),
    )


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_history_frame(_messages(spark, data_dir))


def labelled_messages(log: DataFrame) -> DataFrame:
    """Messages with normalised text, intent, requested count and income threshold."""
    norm = T.normalise(F.col("MESSAGE"))
    return log.select(
        session_id().alias("session_id"), F.col("TURN").alias("turn"), F.col("SENT_AT").alias("sent_at"),
        "MESSAGE", norm.alias("text"),
    ).select(
        "*", T.intent(F.col("text")).alias("intent"),
    )


def question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its intent: decision redirect, unsupported domain, one of twenty reports, or other."""
    out = labelled_messages(_messages(spark, data_dir))
    return out.select("session_id", "turn", "sent_at", F.col("MESSAGE").alias("message"), "intent")


def question_params_frame(log: DataFrame) -> DataFrame:
    base = labelled_messages(log)
    n = T.requested_n(F.col("text"))
    top_n = F.when(F.col("intent") == "top_risk_applicants",
                   F.least(F.coalesce(n, F.lit(T.DEFAULT_TOP_N)), F.lit(T.MAX_TOP_N)))
    return base.select(
        "session_id", "turn", "sent_at", F.col("MESSAGE").alias("message"), "intent",
        n.alias("requested_n"), top_n.alias("top_n"), T.income_threshold(F.col("text")).alias("income_threshold"),
    )


def question_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested count N (capped at 100 for top-risk lists, 5 when not given) and income threshold per message."""
    return question_params_frame(_messages(spark, data_dir))


def question_context_frame(log: DataFrame) -> DataFrame:
    """A follow-up without a topic of its own takes the topic that its session was on.

    Turns count, not rows: a message sent twice is one turn, and of edited versions the last one sent speaks for
    it.  A chain of follow-ups keeps the topic; a message that is neither a follow-up nor on a topic ends it.
    """
    params = question_params_frame(log.filter(F.col("SESSION_ID").isNotNull()))
    follows = T.any_of(T.normalise(F.col("message")), T.FOLLOW_UP_CUES) & (F.col("intent") == T.UNMATCHED_INTENT)
    params = params.withColumn("_follows", F.coalesce(follows, F.lit(False)))
    turns = params.groupBy("session_id", "turn").agg(
        F.max_by(F.struct("intent", "_follows"), F.struct("sent_at", "message")).alias("said"))
    before = last_before(turns, "session_id", "turn", {
        "previous_intent": F.col("said.intent"), "_topic": F.when(~F.col("said._follows"), F.col("said.intent"))}).drop("said")
    reports = ~F.col("_topic").isin(T.UNMATCHED_INTENT, "individual_decision_redirect", "unsupported_domain")
    inherit = F.coalesce(F.col("_follows") & reports, F.lit(False))
    return params.join(before, ["session_id", "turn"]).select(
        "session_id", "turn", "sent_at", "message", "intent", "previous_intent",
        F.when(inherit, F.col("_topic")).otherwise(F.col("intent")).alias("context_intent"),
        inherit.alias("inherited"), "income_threshold",
    )


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_context_frame(_messages(spark, data_dir))
