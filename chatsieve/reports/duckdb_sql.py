"""DuckDB SQL equivalents of the reports."""

from chatsieve.operators.duckdb_sql import (
    ANY_TIME,
    BANNED,
    FLAGS,
    LISTED,
    ON_ARRIVAL,
    OUTCOME_COUNTS,
    TOKENS,
    USER_BLOCKS,
    blocks,
    ever_banned,
    masked,
    moderated,
    routed,
    to_utc,
)

BLOCK_LIST_HISTORY = f"""
WITH {LISTED},
firsts AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY record_key, listed_as ORDER BY seq, place) = 1),
added AS (SELECT seq, list(listed_as ORDER BY place) AS names FROM firsts GROUP BY seq)
SELECT seq, record_key, first_value(user_name) OVER so_far AS user_name,
       coalesce(names, []) AS added_users,
       sum(coalesce(len(names), 0)) OVER so_far::BIGINT AS list_size
FROM block_updates LEFT JOIN added USING (seq) WHERE record_key IS NOT NULL
WINDOW so_far AS (PARTITION BY record_key ORDER BY seq)"""

_MATCHES = """messages m JOIN listed u
    ON u.record_key = m.record_key AND u.name = lower(upper(m.sender))"""

BLOCK_EVIDENCE = f"""
WITH {LISTED}
SELECT m.seq, m.record_key, sender, u.seq AS update_seq, u.ts AS update_ts, listed_as
FROM {_MATCHES} WHERE u.seq < m.seq
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY u.seq, place) = 1"""

BLOCK_PAIR_TRAFFIC = f"""
WITH {LISTED},
pairs AS (
    SELECT record_key, name AS blocked_user, min(seq) AS since_seq FROM listed
    WHERE record_key IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT p.*, count(*) FILTER (seq <= since_seq) AS messages_before,
       count(*) FILTER (seq > since_seq) AS messages_after,
       max(ts) FILTER (seq > since_seq) AS last_attempt_ts
FROM pairs p LEFT JOIN messages m
    ON m.record_key = p.record_key AND lower(upper(sender)) = blocked_user
GROUP BY ALL"""

MOST_BLOCKED_USERS = f"""
WITH {LISTED}
SELECT row_number() OVER (ORDER BY count(DISTINCT record_key) DESC, name)::INT AS place,
       name AS blocked_user, count(DISTINCT record_key) AS owners, min(seq) AS first_seq
FROM listed WHERE record_key IS NOT NULL AND name <> '' GROUP BY name ORDER BY 1 LIMIT 100"""

MUTUAL_BLOCKS = f"""
WITH {USER_BLOCKS}
SELECT a.owner AS user_a, b.owner AS user_b, a.since AS a_seq, b.since AS b_seq,
       if(a.since < b.since, a.owner, b.owner) AS first_blocker
FROM user_blocks a JOIN user_blocks b ON a.owner = b.name AND a.name = b.owner
WHERE a.owner < b.owner"""

MISROUTED_BLOCK_LEAKS = f"""
WITH {LISTED}
SELECT seq, record_key, receiver, sender,
       CASE WHEN record_key IS NULL THEN 'null_key'
            WHEN lower(upper(record_key)) = lower(upper(receiver)) THEN 'key_case'
            ELSE 'other_key' END AS cause
FROM messages m
WHERE {blocks("m.receiver", ON_ARRIVAL)} AND NOT {blocks("m.record_key", ON_ARRIVAL)}"""

LATE_BLOCK_VERDICTS = f"""
WITH {LISTED}
SELECT m.seq, m.ts, m.record_key, sender,
       if(bool_or(u.ts <= m.ts), 'leaked', 'overblocked') AS kind,
       min(u.seq) AS block_seq, min(u.ts) AS block_ts
FROM {_MATCHES}
GROUP BY m.seq, m.ts, m.record_key, sender HAVING bool_or(u.ts <= m.ts) <> bool_or(u.seq < m.seq)"""

NAME_CASE_COLLISIONS = f"""
WITH {LISTED},
twins AS (
    SELECT a.user_name, b.user_name AS twin FROM user_quotas a JOIN user_quotas b
        ON lower(upper(a.user_name)) = lower(upper(b.user_name)) AND a.user_name <> b.user_name),
own AS (SELECT DISTINCT user_name, record_key FROM twins JOIN listed ON listed_as = user_name),
accidents AS (
    SELECT user_name, record_key FROM twins JOIN listed ON listed_as = twin EXCEPT FROM own)
SELECT user_name, count(*) AS twins,
       (SELECT count(record_key) FROM own WHERE user_name = t.user_name) AS listed_by,
       (SELECT count(record_key) FROM accidents WHERE user_name = t.user_name)
           AS blocked_by_accident
FROM twins t GROUP BY user_name"""

BANNED_DICTIONARY = f"""
WITH {BANNED}, {FLAGS}
SELECT b.word, since AS first_ban_seq, count(*) FILTER (ever_banned) AS spellings,
       bool_or(f.banned) AS still_active
FROM banned b JOIN flags f ON lower(upper(f.word)) = b.word GROUP BY ALL"""

BAN_INTERVALS = """
WITH flips AS (
    SELECT * FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL
    QUALIFY banned <> lag(banned, 1, false) OVER (PARTITION BY word ORDER BY seq))
SELECT word, seq AS from_seq, lead(seq) OVER by_word AS to_seq,
       ts AS from_ts, lead(ts) OVER by_word AS to_ts
FROM flips WINDOW by_word AS (PARTITION BY word ORDER BY seq) QUALIFY banned"""

DICTIONARY_AUDIT = f"""
WITH {FLAGS}
SELECT word, 'unmatchable' AS issue, last_seq FROM flags
WHERE ever_banned AND (word = '' OR contains(word, ' '))
UNION ALL SELECT word, 'lift_without_ban', last_seq FROM flags WHERE NOT ever_banned
UNION ALL SELECT word, 'lift_ignored', last_seq FROM flags WHERE ever_banned AND NOT banned
UNION ALL SELECT word, 'case_conflict', last_seq FROM flags f
WHERE EXISTS (SELECT 1 FROM flags g
              WHERE lower(upper(g.word)) = lower(upper(f.word)) AND g.banned <> f.banned)"""

WORD_HIT_COUNTS = f"""
WITH {routed(ON_ARRIVAL)}, {TOKENS}, {BANNED},
shown AS (SELECT * FROM tokens WHERE seq IN (SELECT seq FROM routed WHERE outcome = 'delivered'))
SELECT word, count(seq) AS hits, count(DISTINCT seq) AS message_count,
       count(DISTINCT lower(upper(sender))) AS sender_count
FROM banned LEFT JOIN shown ON token = word AND since < seq GROUP BY word"""

_STILL_BANNED = f"""EXISTS (
    SELECT 1 FROM ({BAN_INTERVALS}) p
    WHERE lower(upper(p.word)) = m.token
      AND from_seq < m.seq AND coalesce(to_seq >= m.seq, true))"""

LIFTED_WORD_OVERMASKING = f"""
WITH {TOKENS}
SELECT token AS word, count(*) AS tokens, count(DISTINCT seq) AS message_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM tokens m WHERE {ever_banned(ON_ARRIVAL)} AND NOT {_STILL_BANNED} GROUP BY token"""

PROPOSED_BAN_IMPACT = f"""
WITH {TOKENS}, {BANNED},
proposed AS (
    SELECT word, count(DISTINCT batch_id) AS batch_count
    FROM (SELECT batch_id, lower(upper(unnest(ban_words))) AS word FROM word_batches)
    WHERE word <> '' AND word NOT IN (SELECT word FROM banned) GROUP BY word),
touched AS (SELECT DISTINCT seq, true AS touched FROM tokens JOIN banned ON token = word)
SELECT word, batch_count, count(seq) AS tokens, count(DISTINCT seq) AS message_count,
       count(DISTINCT seq) FILTER (touched IS NULL) AS newly_masked
FROM proposed LEFT JOIN tokens ON token = word LEFT JOIN touched USING (seq) GROUP BY ALL"""

BAN_EFFECT = f"""
WITH {TOKENS}, {BANNED}
SELECT word, ban_ts,
       count(DISTINCT seq) FILTER (ts >= ban_ts - INTERVAL 168 HOUR AND ts < ban_ts)
           AS messages_before,
       count(DISTINCT seq) FILTER (ts >= ban_ts AND ts < ban_ts + INTERVAL 168 HOUR)
           AS messages_after
FROM banned LEFT JOIN tokens ON token = word GROUP BY word, ban_ts"""

PUNCTUATION_EVASIONS = rf"""
WITH {TOKENS}, {BANNED},
runs AS (
    SELECT seq, lower(upper(unnest(regexp_extract_all(piece, '\pL+')))) AS word
    FROM tokens WHERE token NOT IN (SELECT word FROM banned))
SELECT seq, word, count(*)::INT AS evasions FROM runs JOIN banned USING (word) GROUP BY ALL"""

_UNBANNED = f"""{TOKENS}, {BANNED},
unbanned AS (
    SELECT token, count(*) AS occurrences FROM tokens
    WHERE token NOT IN (SELECT word FROM banned) GROUP BY token)"""

# DuckDB's edit distance counts bytes, so match insertions, deletions and substitutions explicitly.
LOOKALIKE_TOKENS = f"""
WITH {_UNBANNED},
token_cuts AS (SELECT token, unnest(range(length(token))) AS i FROM unbanned),
word_cuts AS (SELECT word, unnest(range(length(word))) AS i FROM banned),
pairs AS (
    SELECT token, word FROM token_cuts JOIN banned ON left(token, i) || substr(token, i + 2) = word
    UNION
    SELECT token, word FROM unbanned JOIN word_cuts ON left(word, i) || substr(word, i + 2) = token
    UNION
    SELECT token, word FROM token_cuts t JOIN word_cuts w ON t.i = w.i
        AND left(token, t.i) || substr(token, t.i + 2) = left(word, w.i) || substr(word, w.i + 2))
SELECT token, word, occurrences FROM pairs JOIN unbanned USING (token) WHERE length(word) >= 5"""

EMBEDDED_BANNED_WORDS = f"""
WITH {_UNBANNED}
SELECT token, word, occurrences FROM unbanned JOIN banned ON contains(token, word)"""

BANNED_PHRASE_HITS = f"""
WITH {BANNED},
phrases AS (
    SELECT DISTINCT list_filter(string_split(word, ' '), lambda t: t <> '') AS parts FROM banned),
texts AS (
    SELECT seq, list_filter(string_split(lower(upper(content)), ' '), lambda t: t <> '') AS text
    FROM messages),
starts AS (SELECT seq, unnest(text) AS token, generate_subscripts(text, 1) AS i FROM texts)
SELECT seq, array_to_string(parts, ' ') AS phrase, count(*)::INT AS occurrences
FROM starts JOIN phrases ON token = parts[1] JOIN texts USING (seq)
WHERE len(parts) >= 2 AND text[i:i + len(parts) - 1] = parts GROUP BY seq, parts"""

RECONCILE = f"""
WITH {routed(ON_ARRIVAL)},
counts AS (
    SELECT (SELECT coalesce(sum(quota), 0)::BIGINT FROM user_quotas) AS expected,
           count(*) AS received,
           count(record_key) FILTER (outcome = 'blocked') AS blocked,
           count(record_key) FILTER (outcome = 'delivered') AS delivered,
           count(*) FILTER (record_key IS NULL AND outcome <> 'rejected') AS unkeyed,
           count(*) FILTER (outcome = 'rejected') AS rejected
    FROM routed)
SELECT *, expected - blocked - delivered AS pending, pending = 0 AS all_processed FROM counts"""

RECEIPT_AUDIT = """
SELECT seq,
       CASE WHEN count(m.seq) = 0 THEN 'stray' WHEN count(r.seq) = 0 THEN 'unfinished'
            WHEN count(DISTINCT finished_ts) > 1 THEN 'repeated' END AS finding,
       count(DISTINCT finished_ts) AS receipt_count,
       min(finished_ts) AS first_finished_ts, max(finished_ts) AS last_finished_ts
FROM messages m FULL JOIN receipts r USING (seq) GROUP BY seq HAVING finding IS NOT NULL"""

BACKLOG_BY_MINUTE = f"""
WITH moves AS (
    SELECT ts, 1 AS change FROM messages
    UNION ALL
    SELECT greatest(ts, min(finished_ts)), -1 FROM messages JOIN receipts USING (seq)
    GROUP BY seq, ts)
SELECT date_trunc('minute', {to_utc("ts")}) AS minute_start,
       count(*) FILTER (change = 1) AS entered, count(*) FILTER (change = -1) AS finished,
       sum(sum(change)) OVER (ORDER BY minute_start)::BIGINT AS backlog
FROM moves GROUP BY minute_start"""

TOPIC_OFFSET_AUDIT = """
WITH records AS (
    SELECT topic, partition_id, record_offset, count(*) AS copies,
           record_offset > lag(record_offset) OVER so_far + 1 AS after_gap,
           ts < max(ts) OVER so_far AS is_late
    FROM topic_records GROUP BY topic, partition_id, record_offset, ts
    WINDOW so_far AS (PARTITION BY topic, partition_id ORDER BY record_offset))
SELECT topic, partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS records, (sum(copies) - count(*))::BIGINT AS repeats,
       max(record_offset) - min(record_offset) + 1 - count(*) AS missing,
       count(*) FILTER (after_gap) AS gaps, count(*) FILTER (is_late) AS out_of_order
FROM records GROUP BY topic, partition_id"""

MASK_COUNTS = f"""
WITH {moderated(ON_ARRIVAL)}
SELECT seq, receiver, sender, masks, typed_masks FROM moderated WHERE outcome = 'delivered'"""

INBOX_LATEST = f"""
WITH {moderated(ON_ARRIVAL)}
SELECT receiver,
       row_number() OVER (PARTITION BY receiver ORDER BY ts DESC, seq DESC)::INT AS place,
       seq, ts, sender, content, count(*) OVER (PARTITION BY receiver) AS inbox_size
FROM moderated WHERE outcome = 'delivered' AND receiver IS NOT NULL QUALIFY place <= 20"""

MODERATION_ROLLUP = f"""
WITH {moderated(ON_ARRIVAL)},
timed AS (
    SELECT *, {to_utc("ts")}::DATE AS utc_day, hour({to_utc("ts")})::INT AS utc_hour FROM moderated)
SELECT CASE WHEN utc_day IS NULL THEN 'total' WHEN utc_hour IS NULL THEN 'day' ELSE 'hour' END
           AS grain,
       utc_day, utc_hour, {OUTCOME_COUNTS}, count(DISTINCT lower(upper(sender))) AS senders
FROM timed GROUP BY ROLLUP (utc_day, utc_hour)"""

SENDER_SCORECARD = f"""
WITH {moderated(ON_ARRIVAL)},
cards AS (
    SELECT lower(upper(sender)) AS sender, count(*) AS sent, {OUTCOME_COUNTS},
           count(DISTINCT record_key) AS recipients
    FROM moderated WHERE sender IS NOT NULL GROUP BY 1)
SELECT sender, sent, blocked, delivered, masked, recipients,
       (SELECT count(DISTINCT record_key) FROM listed WHERE name = sender) AS blocked_by,
       (blocked + masked) / sent AS trouble_rate
FROM cards"""

TOP_OFFENDERS_DAILY = f"""
WITH {TOKENS},
daily AS (
    SELECT {to_utc("ts")}::DATE AS utc_day, lower(upper(sender)) AS sender, count(*) AS hits,
           count(DISTINCT seq) AS message_count
    FROM tokens m WHERE sender IS NOT NULL AND {ever_banned(ON_ARRIVAL)} GROUP BY 1, 2)
SELECT utc_day, row_number() OVER (PARTITION BY utc_day ORDER BY hits DESC, sender)::INT AS place,
       sender, hits, message_count
FROM daily QUALIFY place <= 10"""

QUOTA_USAGE = """
WITH sent AS (
    SELECT sender AS user_name, list(seq ORDER BY seq) AS seqs FROM messages
    WHERE sender IS NOT NULL GROUP BY sender),
accounts AS (
    SELECT *, coalesce(len(seqs), 0) AS attempts, greatest(quota, 0)::BIGINT AS allowance
    FROM user_quotas FULL JOIN sent USING (user_name))
SELECT user_name, quota, attempts, least(attempts, allowance) AS admitted,
       attempts - admitted AS refused, allowance - admitted AS remaining,
       seqs[allowance + 1] AS first_refused_seq
FROM accounts"""

MASS_MAILINGS = f"""
WITH {TOKENS},
worded AS (
    SELECT lower(upper(sender)) AS sender, lower(upper(receiver)) AS receiver, ts,
           string_agg(token, ' ' ORDER BY place) AS wording
    FROM tokens WHERE sender IS NOT NULL AND receiver IS NOT NULL GROUP BY seq, 1, 2, 3)
SELECT sender, {to_utc("ts")}::DATE AS utc_day, wording, count(DISTINCT receiver) AS receivers,
       count(*) AS message_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM worded GROUP BY 1, 2, 3 HAVING receivers >= 10"""

BLOCK_EVASION_COPIES = f"""
WITH {routed(ON_ARRIVAL)}
SELECT m.seq, record_key, m.sender, max(b.seq) AS blocked_seq,
       arg_max(b.sender, b.seq) AS blocked_sender
FROM routed m JOIN routed b USING (record_key, content)
WHERE m.outcome = 'delivered' AND b.outcome = 'blocked' AND b.seq < m.seq
  AND trim(content, ' ') <> ''
GROUP BY ALL"""

BLOCK_VERDICTS = f"""
WITH {routed(ANY_TIME)}
SELECT seq, record_key, sender, outcome = 'blocked' AS blocked FROM routed"""

MASK_WORDS_EVER_BANNED = f"""
WITH {masked(ever_banned(ANY_TIME))} SELECT seq, content, hits FROM masked"""

MASK_WORDS_LATEST = f"""
WITH {FLAGS}, {masked("token IN (SELECT lower(upper(word)) FROM flags WHERE banned)")}
SELECT seq, content, hits FROM masked"""

MASK_WORDS_ASOF_LATEST = (
    f"WITH {masked(_STILL_BANNED)} SELECT seq, content, hits FROM masked"
)

SENTENCES = """
SELECT doc_id, (generate_subscripts(parts, 1) - 1)::INT AS sentence_no, unnest(parts) AS sentence
FROM (SELECT doc_id, string_split(nullif(rtrim(text, '.'), ''), '.') AS parts FROM documents)"""

VOCABULARY = r"""
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\pL+')) AS word FROM documents)
GROUP BY word"""

UNLISTED_WORDS = rf"""
WITH {BANNED}
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(content, '\pL+')) AS word FROM messages)
WHERE lower(upper(word)) NOT IN (SELECT word FROM banned) GROUP BY word"""

SAMPLE_WORDS = f"""
SELECT row_number() OVER (ORDER BY md5('42' || word), word)::INT AS draw_no, word
FROM ({UNLISTED_WORDS}) QUALIFY draw_no <= 100"""

TRENDING_TOKENS = f"""
WITH {TOKENS}, {BANNED},
daily AS (
    SELECT {to_utc("ts")}::DATE AS utc_day, token, count(DISTINCT seq) AS n FROM tokens
    WHERE token NOT IN (SELECT word FROM banned) GROUP BY ALL),
compared AS (
    SELECT d.utc_day, d.token, d.n AS message_count, coalesce(p.n, 0) AS previous_count
    FROM daily d LEFT JOIN daily p ON p.token = d.token AND p.utc_day = d.utc_day - 1)
SELECT utc_day,
       row_number() OVER (PARTITION BY utc_day ORDER BY previous_count - message_count, token)::INT
           AS place,
       token, message_count, previous_count
FROM compared WHERE message_count > previous_count QUALIFY place <= 10"""

_DELIVERIES = f"""{moderated(ON_ARRIVAL)},
deliveries AS (
    SELECT * FROM (
        SELECT seq, ts, lower(upper(sender)) AS sender, lower(upper(receiver)) AS receiver, hits
        FROM moderated WHERE outcome = 'delivered')
    WHERE sender <> '' AND receiver <> '' AND sender <> receiver)"""

UNANSWERED_STREAKS = f"""
WITH {_DELIVERIES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY list_sort([sender, receiver]) ORDER BY seq)
              - row_number() OVER (PARTITION BY sender, receiver ORDER BY seq) AS answers_so_far
    FROM deliveries)
SELECT sender, receiver, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS message_count,
       count(*) FILTER (hits > 0) AS masked
FROM numbered GROUP BY sender, receiver, answers_so_far HAVING count(*) >= 5"""

PILE_ONS = f"""
WITH {_DELIVERIES}
SELECT receiver, {to_utc("ts")}::DATE AS utc_day,
       count(DISTINCT sender) FILTER (hits > 0) AS offenders, count(DISTINCT sender) AS senders,
       count(*) FILTER (hits > 0) AS masked
FROM deliveries GROUP BY 1, 2 HAVING offenders >= 3 AND 2 * offenders >= senders"""
