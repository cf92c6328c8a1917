"""Moderation rules in plain DuckDB SQL, as CTEs shared by the other SQL modules.

Each ``duckdb_sql`` module is a straightforward, unoptimized reference implementation of the code
in its package. The tests compare the two. ``lower(upper(x))`` implements case folding in DuckDB.
"""

LISTED = """listed AS (
    SELECT *, lower(upper(listed_as)) AS name
    FROM (SELECT seq, ts, record_key, unnest(blocked_users) AS listed_as,
                 generate_subscripts(blocked_users, 1) AS place FROM block_updates))"""

BANNED = """banned AS (
    SELECT lower(upper(word)) AS word, min(seq) AS since, arg_min(ts, seq) AS ban_ts
    FROM word_updates WHERE banned AND word <> '' GROUP BY 1)"""

PIECES = """pieces AS (
    SELECT *, lower(upper(piece)) AS token
    FROM (SELECT seq, ts, sender, receiver, unnest(string_split(content, ' ')) AS piece,
                 generate_subscripts(string_split(content, ' '), 1) AS place FROM messages))"""

TOKENS = f"{PIECES}, tokens AS (SELECT * FROM pieces WHERE token <> '')"

ANY_TIME = "true"
ON_ARRIVAL = "u.seq < m.seq"


def to_utc(ts: str) -> str:
    """Return SQL that converts ``ts`` to UTC wall-clock time in any connection time zone."""
    return f"make_timestamp(epoch_us({ts}))"


def masked(hit_predicate: str) -> str:
    """Build the ``marked`` and ``masked`` CTEs from a predicate on the ``pieces`` row ``m``."""
    return f"""{TOKENS},
    marked AS (SELECT *, token <> '' AND ({hit_predicate}) AS hit FROM pieces m),
    masked AS (
        SELECT seq, CAST(count_if(hit) AS INT) AS hits,
               CAST(count_if(hit OR piece = '***') AS INT) AS masks,
               CAST(count_if(piece = '***') AS INT) AS typed_masks,
               rtrim(string_agg(if(hit, '***', piece), ' ' ORDER BY place), ' ') AS content
        FROM marked GROUP BY seq)"""


def ever_banned(update_filter: str) -> str:
    """Build a predicate for whether a qualifying update ``u`` bans ``m.token``."""
    return f"""EXISTS (SELECT 1 FROM word_updates u
                       WHERE u.banned AND lower(upper(u.word)) = m.token AND {update_filter})"""


def blocks(owner: str, update_filter: str) -> str:
    """Build a predicate for whether ``owner`` blocks ``m.sender`` in a qualifying update ``u``."""
    return f"""EXISTS (SELECT 1 FROM listed u
                       WHERE u.record_key = {owner} AND u.name = lower(upper(m.sender))
                         AND {update_filter})"""


def routed(update_filter: str) -> str:
    return f"""{LISTED},
    routed AS (
        SELECT *, CASE WHEN sender IS NULL THEN 'rejected'
                       WHEN {blocks("m.record_key", update_filter)} THEN 'blocked'
                       WHEN content IS NULL THEN 'rejected'
                       ELSE 'delivered' END AS outcome
        FROM messages m)"""


def moderated(update_filter: str) -> str:
    return f"""{routed(update_filter)}, {masked(ever_banned(update_filter))},
    moderated AS (
        SELECT r.seq, ts, record_key, receiver, sender, outcome,
               coalesce(k.content, r.content) AS content, coalesce(hits, 0) AS hits,
               masks, typed_masks
        FROM routed r LEFT JOIN masked k ON k.seq = r.seq AND outcome = 'delivered')"""


OUTCOME_COUNTS = """
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'blocked') AS blocked,
    count(*) FILTER (outcome = 'delivered') AS delivered,
    count(*) FILTER (hits > 0) AS masked"""

FLAGS = """flags AS (
    SELECT word, arg_max(banned, seq) AS banned, max(seq) AS last_seq,
           bool_or(banned) AS ever_banned
    FROM word_updates WHERE word IS NOT NULL AND banned IS NOT NULL GROUP BY word)"""

USER_BLOCKS = f"""{LISTED},
    user_blocks AS (
        SELECT lower(upper(record_key)) AS owner, name, min(seq) AS since
        FROM listed WHERE record_key <> '' AND name <> '' GROUP BY 1, 2)"""
