"""DuckDB reference query for the closed-form model."""

from chatsieve.operators.duckdb_sql import ANY_TIME, BANNED, TOKENS, routed

LEARN_BAN_CANDIDATES = f"""
WITH {routed(ANY_TIME)}, {TOKENS}, {BANNED},
used AS (
    SELECT seq, outcome = 'blocked' AS blocked FROM routed
    WHERE sender IS NOT NULL AND content IS NOT NULL),
counts AS (
    SELECT token, count(DISTINCT seq) FILTER (blocked) AS in_blocked,
           count(DISTINCT seq) FILTER (NOT blocked) AS in_other
    FROM tokens JOIN used USING (seq) WHERE token NOT IN (SELECT word FROM banned)
    GROUP BY token HAVING count(DISTINCT seq) >= 5)
SELECT *, ((in_blocked + 1) / (SELECT count(*) + 2 FROM used WHERE blocked))
          / ((in_other + 1) / (SELECT count(*) + 2 FROM used WHERE NOT blocked)) AS ratio
FROM counts"""
