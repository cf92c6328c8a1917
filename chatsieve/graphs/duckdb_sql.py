"""DuckDB reference queries for the exact graph analyses."""

from chatsieve.operators.duckdb_sql import BANNED, TOKENS, USER_BLOCKS

FEUD_GROUPS = f"""
WITH RECURSIVE {USER_BLOCKS},
feuds AS (
    SELECT a.owner, a.name FROM user_blocks a JOIN user_blocks b
        ON a.owner = b.name AND a.name = b.owner AND a.owner <> a.name),
reached AS (
    SELECT owner AS user_name, owner AS member FROM feuds
    UNION
    SELECT user_name, name FROM reached JOIN feuds ON owner = member)
SELECT user_name, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_name"""

BLOCK_SUGGESTIONS = f"""
WITH {USER_BLOCKS},
wrote AS (
    SELECT DISTINCT lower(upper(sender)) AS sender, lower(upper(receiver)) AS receiver
    FROM messages WHERE sender <> '' AND receiver <> '')
SELECT m.receiver AS recipient, m.sender AS suggested_user, count(*) AS blocking_contacts
FROM wrote m JOIN wrote c ON c.sender = m.receiver
JOIN user_blocks b ON b.owner = c.receiver AND b.name = m.sender
WHERE m.sender <> m.receiver AND c.receiver NOT IN (m.sender, m.receiver)
  AND NOT EXISTS (SELECT 1 FROM user_blocks o WHERE o.owner = m.receiver AND o.name = m.sender)
GROUP BY ALL HAVING count(*) >= 2"""

WORD_SPREAD = f"""
WITH RECURSIVE {TOKENS}, {BANNED},
uses AS (
    SELECT word, seq, lower(upper(sender)) AS sender, lower(upper(receiver)) AS receiver
    FROM tokens JOIN banned ON token = word WHERE sender IS NOT NULL),
firsts AS (SELECT word, sender AS user_name, min(seq) AS first_seq FROM uses GROUP BY ALL),
parents AS (
    SELECT f.*, arg_max(sender, seq) AS parent
    FROM firsts f LEFT JOIN uses u ON u.word = f.word AND receiver = user_name AND seq < first_seq
    GROUP BY ALL),
traced AS (
    SELECT *, user_name AS origin, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.*, origin, depth + 1
    FROM parents p JOIN traced t ON t.word = p.word AND t.user_name = p.parent)
SELECT * FROM traced"""
