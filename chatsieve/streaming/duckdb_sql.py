"""DuckDB SQL for the expected output of the typed-table streams once all input is processed."""

from chatsieve.operators.duckdb_sql import (
    ANY_TIME,
    FLAGS,
    LISTED,
    ON_ARRIVAL,
    OUTCOME_COUNTS,
    ever_banned,
    masked,
    moderated,
    routed,
    to_utc,
)

STREAM_MODERATE = f"""
WITH {moderated(ON_ARRIVAL)}
SELECT seq, record_key, receiver, sender, outcome, content FROM moderated"""

STREAM_BLOCK = f"""
WITH {routed(ON_ARRIVAL)}
SELECT seq, record_key, content, receiver, sender, outcome = 'blocked' AS blocked
FROM routed WHERE sender IS NOT NULL"""

STREAM_BLOCK_LISTS = f"""
WITH {LISTED},
firsts AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY record_key, listed_as ORDER BY seq, place) = 1),
merged AS (SELECT record_key, list(listed_as ORDER BY seq, place) AS names FROM firsts GROUP BY 1)
SELECT record_key, first(user_name ORDER BY seq) AS user_name,
       coalesce(first(names), []) AS blocked_users, count(*) AS updates, max(seq) AS last_seq
FROM block_updates LEFT JOIN merged USING (record_key)
WHERE record_key IS NOT NULL GROUP BY record_key"""

STREAM_WORD_FLAGS = f"WITH {FLAGS} SELECT * FROM flags"

STREAM_DROP_RESENDS = """
SELECT min(seq) AS seq, ts, record_key, content, receiver, sender, blocked
FROM messages GROUP BY ALL"""

STREAM_SENDER_QUOTA = """
WITH charged AS (
    SELECT seq, sender,
           coalesce(quota, 0) - row_number() OVER (PARTITION BY sender ORDER BY seq) AS balance
    FROM messages LEFT JOIN user_quotas ON user_name = sender)
SELECT seq, sender, balance >= 0 AS admitted, greatest(balance, 0)::INT AS remaining
FROM charged"""

STREAM_OUTCOME_WINDOWS = f"""
WITH {moderated(ANY_TIME)}
SELECT date_trunc('hour', {to_utc("ts")}) AS window_start, {OUTCOME_COUNTS}
FROM moderated GROUP BY 1"""

STREAM_FLOOD_ALERTS = f"""
WITH windows AS (
    SELECT lower(upper(sender)) AS sender, record_key,
           time_bucket(INTERVAL 5 MINUTE, {to_utc("ts")}) - to_minutes(unnest([0, 5])) AS window_start
    FROM messages WHERE sender IS NOT NULL)
SELECT sender, window_start, count(*) AS message_count, count(DISTINCT record_key) AS recipients
FROM windows GROUP BY ALL HAVING count(*) >= 10"""

STREAM_RECEIPT_TIMEOUTS = """
SELECT seq, ts, record_key, ts + INTERVAL 10 MINUTE AS deadline_ts
FROM messages m
WHERE NOT EXISTS (
    SELECT 1 FROM receipts r WHERE r.seq = m.seq AND finished_ts <= ts + INTERVAL 10 MINUTE)"""

STREAM_CHAT_SESSIONS = f"""
WITH {masked(ever_banned(ANY_TIME))},
paired AS (
    SELECT least(lower(upper(sender)), lower(upper(receiver))) AS user_a,
           greatest(lower(upper(sender)), lower(upper(receiver))) AS user_b,
           ts, coalesce(hits, 0) AS hits
    FROM messages LEFT JOIN masked USING (seq) WHERE sender IS NOT NULL AND receiver IS NOT NULL),
paused AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_a, user_b ORDER BY ts)
              > 1800000000 AS after_pause
    FROM paired),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_a, user_b ORDER BY ts) AS n
    FROM paused)
SELECT user_a, user_b, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS message_count,
       sum(hits)::BIGINT AS hits
FROM numbered GROUP BY user_a, user_b, n"""
