"""DuckDB SQL stating what the log sources return, used to test them.

The tables are registered as views under their names.  Each constant is a chain of common table
expressions that later statements extend; ``select_from`` closes a chain with a query.
"""

# Sequence logs, their first delivery and recording start (scan_sequences).
SEQUENCES_CTE = r"""
WITH deliveries AS (
  SELECT project, download, day, rel_path, content,
         row_number() OVER (PARTITION BY project, rel_path ORDER BY download, day) AS rn
  FROM log_files
  WHERE suffix(rel_path, '_data.txt') AND day IS NOT NULL
),
seq_ids AS (
  SELECT project, rel_path, download, day, content,
         nullif(regexp_extract(rel_path, '^.*([0-9]{8}-[0-9]{6})', 1), '') AS seq_id
  FROM deliveries WHERE rn = 1
),
sequences AS (
  SELECT project, rel_path, download, day, content, seq_id,
         CASE WHEN CAST(substr(seq_id, 14, 2) AS INTEGER) < 60
              THEN try_strptime(seq_id, '%Y%m%d-%H%M%S') END AS seq_start
  FROM seq_ids
)"""

# Lines of each stamped log with zero-based numbers, and the first frame line (log_lines).
LINES_CTE = SEQUENCES_CTE + r""",
split_logs AS (
  SELECT project, rel_path, seq_id, seq_start,
         string_split_regex(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS drop_last
  FROM sequences WHERE seq_start IS NOT NULL
),
log_arrays AS (
  SELECT project, rel_path, seq_id, seq_start, parts[1:len(parts) - drop_last] AS lines
  FROM split_logs
),
layouts AS (
  SELECT *, coalesce(lower(substr(lines[2], 1, 3)) = 'acq', false) AS is_2023 FROM log_arrays
),
log_lines AS (
  SELECT project, rel_path, seq_id, seq_start, is_2023, i AS line_no, lines[i + 1] AS line
  FROM layouts, unnest(range(len(lines))) AS r(i)
)"""

# Good frame rows (scan_frames).
FRAMES_CTE = LINES_CTE + r""",
candidates AS (
  SELECT project, rel_path, seq_id, line_no, line,
         CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) END AS token,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS payload
  FROM log_lines
  WHERE line_no >= CASE WHEN is_2023 THEN 2 ELSE 4 END AND NOT regexp_matches(line, '^\s*$')
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(token, '^[0-9]{8}-[0-9]{6}(-[0-9]{1,6})?$')
              AND CAST(substr(token, 14, 2) AS INTEGER) < 60
         THEN try_strptime(substr(token, 1, 15), '%Y%m%d-%H%M%S')
              + to_microseconds(CASE WHEN length(token) > 15
                                     THEN CAST(rpad(substr(token, 17), 6, '0') AS BIGINT) ELSE 0 END)
    END AS ts
  FROM candidates
),
frames AS (
  SELECT project, rel_path, seq_id, line_no, token, ts, payload FROM parsed WHERE ts IS NOT NULL
)"""

# Settings lines split into fields, 2023-layout lines rewritten first (scan_acq_config).
ACQ_CTE = FRAMES_CTE + r""",
acq_split AS (
  SELECT project, rel_path, seq_id, seq_start, line_no, is_2023, string_split(line, ',') AS a
  FROM log_lines WHERE strpos(lower(line), 'acq_conf') > 0
),
acq_fields AS (
  SELECT project, rel_path, seq_id, seq_start, line_no,
         CASE WHEN is_2023 AND len(a) >= 16
              THEN list_concat(a[1:5], ['1'], a[6:9], ['10'], a[10:16], ['0'], a[17:len(a) - 5], a[len(a) - 1:len(a)])
              ELSE a END AS f
  FROM acq_split
)"""


def select_from(cte: str, query: str) -> str:
    """Close a chain of common table expressions with ``query``."""
    return cte + "\n" + query


SCAN_SEQUENCES_SQL = select_from(
    SEQUENCES_CTE, "SELECT project, rel_path, download, day, seq_id, seq_start FROM sequences"
)
SCAN_FRAMES_SQL = select_from(FRAMES_CTE, "SELECT * FROM frames")

# Header lines and layout of every delivered sequence log, stamped or not (extract_headers);
# appended to any chain that holds ``sequences``.
HEADERS_PART = r""",
all_arrays AS (
  SELECT project, rel_path,
         string_split_regex(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS drop_last
  FROM sequences
),
all_lines AS (
  SELECT project, rel_path, parts[1:len(parts) - drop_last] AS lines FROM all_arrays
),
headers AS (
  SELECT project, rel_path,
    coalesce(list_filter(lines, lambda x: prefix(lower(x), 'hw'))[-1], '') AS hw,
    coalesce(list_filter(lines, lambda x: prefix(lower(x), 'acq'))[-1], '') AS acq,
    coalesce(list_filter(lines, lambda x: NOT prefix(lower(x), 'hw') AND NOT prefix(lower(x), 'acq')
                                          AND contains(x, ';'))[-1], '') AS sep,
    CASE WHEN coalesce(prefix(lower(lines[2]), 'acq'), false) THEN '2023'
         WHEN coalesce(prefix(lower(lines[3]), 'acq'), false) THEN '2021' ELSE 'other' END AS layout,
    CAST(len(lines) AS BIGINT) AS n_lines
  FROM all_lines
)"""

HEADERS_CTE = SEQUENCES_CTE + HEADERS_PART


def hw_out(hw: str) -> str:
    """SQL for the 2021-layout form of a 2023-layout HW line."""
    h = f"string_split({hw}, ',')"
    return (f"CASE WHEN len({h}) >= 13 THEN array_to_string(list_concat(({h})[1:7], ['0'], ({h})[8:13], "
            f"['193.49.112.100'], ({h})[14:len({h})]), ',') ELSE {hw} END")


def acq_out(acq: str) -> str:
    """SQL for the 2021-layout form of a 2023-layout ACQ line."""
    a = f"string_split({acq}, ',')"
    return (f"CASE WHEN len({a}) >= 16 THEN array_to_string(list_concat(({a})[1:5], ['1'], ({a})[6:9], ['10'], "
            f"({a})[10:16], ['0'], ({a})[17:len({a}) - 5], ({a})[len({a}) - 1:len({a})]), ',') ELSE {acq} END")


EXTRACT_HEADERS_SQL = select_from(HEADERS_CTE, "SELECT * FROM headers")
MIGRATE_HW_HEADER_SQL = select_from(
    HEADERS_CTE,
    """SELECT project, rel_path, hw AS hw_in,
       CASE WHEN len(h) >= 13
            THEN array_to_string(list_concat(h[1:7], ['0'], h[8:13], ['193.49.112.100'], h[14:len(h)]), ',')
            ELSE hw END AS hw_out
       FROM (SELECT *, string_split(hw, ',') AS h FROM headers WHERE layout = '2023')""",
)
MIGRATE_ACQ_HEADER_SQL = select_from(
    HEADERS_CTE,
    """SELECT project, rel_path, acq AS acq_in,
       CASE WHEN len(a) >= 16
            THEN array_to_string(list_concat(a[1:5], ['1'], a[6:9], ['10'], a[10:16], ['0'], a[17:len(a) - 5],
                                             a[len(a) - 1:len(a)]), ',')
            ELSE acq END AS acq_out
       FROM (SELECT *, string_split(acq, ',') AS a FROM headers WHERE layout = '2023')""",
)


def frames_of(source: str, carry: str) -> str:
    """CTEs ``<source>_lines`` and ``<source>_frames``: frame rows of the logs in CTE ``source``.

    ``source`` has ``content`` and the columns named in ``carry`` (comma-separated); lines and
    tokens are parsed as in ``FRAMES_CTE``.
    """
    return rf""",
{source}_arrays AS (
  SELECT {carry}, string_split_regex(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS drop_last
  FROM {source}
),
{source}_lines AS (
  SELECT {carry}, coalesce(lower(substr(lines[2], 1, 3)) = 'acq', false) AS is_2023, i AS line_no,
         lines[i + 1] AS line
  FROM (SELECT {carry}, parts[1:len(parts) - drop_last] AS lines FROM {source}_arrays), unnest(range(len(lines))) AS r(i)
),
{source}_frames AS (
  SELECT * FROM (
    SELECT {carry}, line_no,
      CASE WHEN regexp_matches(token, '^[0-9]{{8}}-[0-9]{{6}}(-[0-9]{{1,6}})?$')
                AND CAST(substr(token, 14, 2) AS INTEGER) < 60
           THEN try_strptime(substr(token, 1, 15), '%Y%m%d-%H%M%S')
                + to_microseconds(CASE WHEN length(token) > 15
                                       THEN CAST(rpad(substr(token, 17), 6, '0') AS BIGINT) ELSE 0 END)
      END AS ts
    FROM (SELECT *, CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 1) END AS token
          FROM {source}_lines
          WHERE line_no >= CASE WHEN is_2023 THEN 2 ELSE 4 END AND NOT regexp_matches(line, '^\s*$'))
  ) WHERE ts IS NOT NULL
)"""

MIGRATE_LOGS_SQL = rf"""
WITH files AS (
  SELECT DISTINCT project, download, day, rel_path, content FROM log_files
),
split AS (
  SELECT *, string_split_regex(content, '\r\n|\r|\n') AS parts,
         CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$') THEN 1 ELSE 0 END AS drop_last
  FROM files
),
layouts AS (
  SELECT project, download, day, rel_path, content, lines,
         suffix(rel_path, '_data.txt') AS is_log,
         coalesce(prefix(lower(lines[2]), 'acq'), false) AS is_2023,
         coalesce(list_filter(lines, lambda x: prefix(lower(x), 'hw'))[-1], '') AS hw,
         coalesce(list_filter(lines, lambda x: prefix(lower(x), 'acq'))[-1], '') AS acq
  FROM (SELECT *, parts[1:len(parts) - drop_last] AS lines FROM split)
)
SELECT project, download, day, rel_path,
       CASE WHEN is_log AND is_2023 THEN 'migrated' WHEN is_log THEN 'unchanged' ELSE 'skipped' END AS status,
       CASE WHEN is_log AND is_2023 THEN regexp_replace(rel_path, '_data\.txt$', '_data_2023format.txt') END
         AS archive_path,
       CASE WHEN is_log AND is_2023
            THEN array_to_string(list_concat([{hw_out("hw")}, '', {acq_out("acq")}, ''], lines[3:len(lines)]), chr(10))
                 || chr(10)
            ELSE content END AS content_out
FROM layouts"""
