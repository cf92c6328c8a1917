"""DuckDB SQL queries that reproduce the results of the batch jobs on typed tables."""

from chatsieve.operators.duckdb_sql import (
    ANY_TIME,
    FLAGS,
    LISTED,
    ON_ARRIVAL,
    blocks,
    ever_banned,
    masked,
    moderated,
)

MODERATE = f"""
WITH {moderated(ANY_TIME)}
SELECT seq, record_key, receiver, sender, content FROM moderated WHERE outcome = 'delivered'"""

MODERATE_ASOF = f"""
WITH {moderated(ON_ARRIVAL)}
SELECT seq, ts, receiver, sender, outcome, content, hits FROM moderated"""

AUTO_BLOCK_UPDATES = f"""
WITH {moderated(ON_ARRIVAL)}
SELECT seq, receiver AS record_key, receiver AS user_name, [sender] AS blocked_users
FROM moderated WHERE masks > 2 AND receiver IS NOT NULL"""

REMODERATE_ARCHIVE = f"""
SELECT seq, if(today.content IS NULL, 'withdrawn', 'remasked') AS revision,
       earlier.content AS old_content, today.content AS new_content
FROM ({MODERATE_ASOF}) earlier LEFT JOIN ({MODERATE}) today USING (seq)
WHERE outcome = 'delivered' AND earlier.content IS DISTINCT FROM today.content"""

_SENT_CTE = """sent AS (
    SELECT m.* FROM messages m JOIN user_quotas ON user_name = sender
    WHERE receiver IS NOT NULL AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY seq) <= quota)"""

SEND_MESSAGES = f"""
WITH {_SENT_CTE}
SELECT seq, receiver AS record_key,
       json_object('content', content, 'receiver', receiver, 'sender', sender,
                   'blocked', false)::VARCHAR AS value_json
FROM sent"""

EXCHANGE_MESSAGES = f"""
WITH {_SENT_CTE}, {LISTED}, {masked(ever_banned(ANY_TIME))},
drafts AS (
    SELECT seq, receiver, sender,
           CASE WHEN sender IS NULL OR receiver IS NULL OR content IS NULL THEN 'invalid'
                WHEN seq NOT IN (SELECT seq FROM sent) THEN 'over_quota'
                WHEN {blocks("m.receiver", ANY_TIME)} THEN 'blocked'
                ELSE 'delivered' END AS status
    FROM messages m)
SELECT drafts.*, if(status = 'delivered', content, NULL) AS received_content
FROM drafts LEFT JOIN masked USING (seq)"""

EXPORT_LOGS = """
SELECT 'new_messages' AS topic, seq, ts, record_key,
       json_object('content', content, 'receiver', receiver, 'sender', sender,
                   'blocked', coalesce(blocked, false))::VARCHAR AS value_text
FROM messages
UNION ALL
SELECT 'user_info', seq, ts, record_key,
       json_object('userName', user_name, 'blockedUsers', blocked_users)::VARCHAR
FROM block_updates
UNION ALL
SELECT 'cenz_words', seq, ts, word, CASE banned WHEN true THEN '01' WHEN false THEN '00' END
FROM word_updates"""

PUBLISH_BLOCK_LISTS = """
SELECT q.user_name AS record_key,
       json_object('userName', q.user_name, 'blockedUsers', list_filter(
           coalesce(blocked_users, []),
           lambda name: name IS NULL OR lower(upper(name)) <> lower(upper(q.user_name))
       ))::VARCHAR AS value_json
FROM user_quotas q LEFT JOIN stored_block_lists s ON s.record_key = q.user_name"""

PUBLISH_WORD_BATCHES = """
WITH entries AS (
    SELECT batch_id, '01' AS value_hex, unnest(ban_words) AS word,
           generate_subscripts(ban_words, 1) AS place FROM word_batches
    UNION ALL
    SELECT batch_id, '00', unnest(lift_words), generate_subscripts(lift_words, 1)
    FROM word_batches),
kept AS (
    SELECT batch_id, value_hex, word, min(place) AS place FROM entries e
    WHERE word <> '' AND (value_hex = '01' OR NOT EXISTS (
        SELECT 1 FROM entries b WHERE b.batch_id = e.batch_id AND b.value_hex = '01'
                                  AND lower(upper(b.word)) = lower(upper(e.word))))
    GROUP BY ALL)
SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY value_hex DESC, place)::INT AS send_order,
       word, value_hex
FROM kept"""

MERGE_BLOCK_STORE = """
WITH lists AS (
    SELECT record_key, user_name, blocked_users, 0 AS source, 0 AS seq FROM stored_block_lists
    UNION ALL
    SELECT record_key, user_name, blocked_users, 1, seq FROM block_updates
    WHERE record_key IS NOT NULL),
entries AS (
    SELECT * FROM (SELECT record_key, source, seq, unnest(blocked_users) AS entry,
                          generate_subscripts(blocked_users, 1) AS place FROM lists)
    QUALIFY row_number() OVER (PARTITION BY record_key, entry ORDER BY source, seq, place) = 1),
merged AS (
    SELECT record_key, list(entry ORDER BY source, seq, place) AS names, max(source) = 1 AS grew
    FROM entries GROUP BY record_key)
SELECT record_key, user_name, coalesce(names, []) AS blocked_users,
       CASE WHEN source = 1 THEN 'inserted' WHEN grew THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM lists LEFT JOIN merged USING (record_key)
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY source, seq) = 1"""

MERGE_WORD_STORE = f"""
WITH {FLAGS}
SELECT word,
       if(s.word IS NULL OR f.last_seq > s.last_seq, f.banned, s.banned) AS banned,
       greatest(f.last_seq, s.last_seq) AS last_seq,
       CASE WHEN s.word IS NULL THEN 'inserted' WHEN f.last_seq > s.last_seq THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored_word_flags s FULL JOIN flags f USING (word)"""

_SECOND_PERIOD_START = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
_PUBLISHED_BY_MESSAGE_PERIOD = (
    f"(u.ts < {_SECOND_PERIOD_START} OR m.ts >= {_SECOND_PERIOD_START})"
)
_IN_WORD_BATCH = f"""EXISTS (
    SELECT 1 FROM (SELECT ts, unnest(ban_words) AS word FROM word_batches) u
    WHERE lower(upper(u.word)) = m.token AND {_PUBLISHED_BY_MESSAGE_PERIOD})"""

MODERATE_PERIOD = f"""
WITH {LISTED},
{masked("token IN (SELECT coalesce(lower(upper(unnest(ban_words))), '') FROM word_batches)")}
SELECT seq, ts,
       if({blocks("m.receiver", ANY_TIME)}, 'blocked_messages', 'processed_messages') AS out_topic,
       receiver, sender, if({blocks("m.receiver", ANY_TIME)}, m.content, masked.content) AS content
FROM messages m JOIN masked USING (seq) WHERE sender IS NOT NULL AND receiver IS NOT NULL"""

REPUBLISH_POLICY = f"""
WITH {LISTED}, {masked(_IN_WORD_BATCH)},
judged AS (SELECT *, {blocks("m.receiver", _PUBLISHED_BY_MESSAGE_PERIOD)} AS stopped FROM messages m)
SELECT seq, if(ts < {_SECOND_PERIOD_START}, 1, 2) AS round_no,
       if(stopped, 'blocked_messages', 'processed_messages') AS out_topic, receiver, sender,
       if(stopped, judged.content, masked.content) AS content
FROM judged JOIN masked USING (seq) WHERE sender IS NOT NULL AND receiver IS NOT NULL"""
