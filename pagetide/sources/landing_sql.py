"""Reference SQL fragments (DuckDB dialect) over the landed tables.

The queries' reference SQL is written independently of the Spark code,
from the same rules, and the tests compare both.  These common table
expressions state the shared rules once: each response once, usable pages,
array elements with their 0-based position, typed fields, accepted records.
"""

ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"


def _ts(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{ISO}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def _int(path: str) -> str:
    return (
        f"CASE WHEN json_type(e, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract_string(e, '{path}') AS BIGINT) END"
    )


def _once(table: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


def _elements(once: str, extra: str = "") -> str:
    return f"""
  SELECT response_id, run_id, repo_id, fetch_id, page, request_path, fetched_at, landed_at{extra},
         CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e
  FROM (SELECT *, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr
        FROM {once} WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')"""


# Issue objects of usable pages, typed; accepted ones; newest accepted per id.
ISSUE_CTES = f"""
issue_once AS ({_once('issue_responses')}),
issue_elems AS ({_elements('issue_once')}),
issue_objs AS (
  SELECT *,
    {_int('$.id')} AS id,
    {_int('$.number')} AS number,
    json_extract_string(e, '$.state') AS state,
    json_extract_string(e, '$.title') AS title,
    json_extract_string(e, '$.body') AS body,
    json_extract_string(e, '$.updated_at') AS updated_at_text,
    {_ts("json_extract_string(e, '$.updated_at')")} AS updated_at,
    {_ts("json_extract_string(e, '$.created_at')")} AS created_at,
    {_ts("json_extract_string(e, '$.closed_at')")} AS closed_at,
    json_extract_string(e, '$.repository_url') AS repository_url,
    contains(request_path, 'state=all') AS full_listing
  FROM issue_elems
),
accepted_issues AS (SELECT * FROM issue_objs WHERE id IS NOT NULL AND updated_at IS NOT NULL),
newest_issues AS (
  SELECT * FROM accepted_issues
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC, response_id DESC, pos DESC) = 1
)"""

# Comment objects of usable pages, typed; accepted ones.
COMMENT_CTES = f"""
comment_once AS ({_once('comment_responses')}),
comment_elems AS ({_elements('comment_once', ', parent_number')}),
comment_objs AS (
  SELECT *,
    {_int('$.id')} AS id,
    {_int('$.user.id')} AS user__id,
    json_extract_string(e, '$.user.login') AS user__login,
    json_extract_string(e, '$.user.type') AS user__type,
    json_extract_string(e, '$.body') AS body,
    {_ts("json_extract_string(e, '$.created_at')")} AS created_at,
    {_ts("json_extract_string(e, '$.updated_at')")} AS updated_at
  FROM comment_elems
),
accepted_comments AS (SELECT * FROM comment_objs WHERE id IS NOT NULL AND updated_at IS NOT NULL)"""

# Each repository's latest saved cursor, and its starting cursor for a replay.
CURSOR_CTES = f"""
latest_cursor AS (
  SELECT repo_id, last_value, saved_at, {_ts('last_value')} AS saved_cursor
  FROM sync_cursors QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY saved_at DESC) = 1
),
start_cursor AS (
  SELECT repo_id, CASE WHEN last_value IS NULL THEN TIMESTAMPTZ '2026-09-01 00:00:00+00' ELSE saved_cursor END AS cursor,
         last_value IS NULL AS from_lookback, saved_at
  FROM latest_cursor
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
