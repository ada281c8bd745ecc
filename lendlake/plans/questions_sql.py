"""Reference SQL (DuckDB dialect, raw tables as views under their names) for the analyst-message jobs.

Unicode white space is the class [\\s\\x{000B}\\x{0085}\\p{Z}] (ASCII white space, vertical tab, next
line, and every space, line and paragraph separator), the same set as Java's Unicode \\s.
"""

_TRIMMED = (r"regexp_replace(MESSAGE, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')")

MESSAGE_CHECKS_SQL = f"""
SELECT coalesce(SESSION_ID, 'default') AS session_id, TURN AS turn,
       CAST(length({_TRIMMED}) AS INTEGER) AS trimmed_length,
       CASE WHEN length({_TRIMMED}) = 0 THEN 'blank' WHEN length({_TRIMMED}) > 2000 THEN 'too_long'
            ELSE 'ok' END AS status,
       row_number() OVER (PARTITION BY coalesce(SESSION_ID, 'default'), TURN, MESSAGE) > 1 AS repeated
FROM chat_messages
"""

SESSION_ACTIVITY_SQL = f"""
SELECT coalesce(SESSION_ID, 'default') AS session_id, count(*) AS messages, count(DISTINCT TURN) AS distinct_turns,
       count(*) FILTER (WHERE length({_TRIMMED}) = 0) AS blank_messages,
       min(SENT_AT) AS first_at, max(SENT_AT) AS last_at
FROM chat_messages GROUP BY 1
ORDER BY session_id
"""

CONVERSATION_HISTORY_SQL = """
WITH rows_ AS (SELECT DISTINCT * FROM chat_messages WHERE SESSION_ID IS NOT NULL),
k AS (SELECT SESSION_ID AS session_id, TURN AS turn, SENT_AT AS sent_at,
             coalesce(list(MESSAGE) OVER (PARTITION BY SESSION_ID ORDER BY TURN, SENT_AT, MESSAGE
                                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS kept
      FROM rows_)
SELECT session_id, turn, sent_at, kept,
       CASE WHEN len(kept) <= 3 THEN kept ELSE kept[len(kept) - 2:] END AS shown
FROM k
"""
