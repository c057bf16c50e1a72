"""DuckDB SQL stating what the ingest jobs return, used to test them."""

from moorspark.operators.samples_sql import GROUPS_CTE
from moorspark.sources.logs_sql import SEQUENCES_CTE, frames_of, select_from

# Delivered files once each, with byte lengths (flatten_downloads).
FLAT_CTE = r"""
WITH delivered AS (
  SELECT DISTINCT project, download, day, rel_path, 'log' AS kind, CAST(octet_length(encode(content)) AS BIGINT) AS length
  FROM log_files
  UNION ALL
  SELECT DISTINCT project, download, day, rel_path, 'image' AS kind, length FROM image_files
),
flat AS (
  SELECT project, download, day, rel_path, split_part(rel_path, '/', 1) AS entry, 'raw/' || rel_path AS target_path,
         kind, length
  FROM delivered WHERE day IS NOT NULL
),
raw_entries AS (
  SELECT DISTINCT project, split_part(rel_path, '/', 2) AS entry FROM raw_catalog
  WHERE prefix(rel_path, 'raw/') AND split_part(rel_path, '/', 2) <> ''
),
firsts AS (
  SELECT project, entry, min(download || chr(1) || day) AS first_key FROM flat GROUP BY project, entry
),
decisions AS (
  SELECT f.*, CASE WHEN f.download || chr(1) || f.day = x.first_key AND r.entry IS NULL
                   THEN 'copied' ELSE 'skipped' END AS action
  FROM flat f JOIN firsts x ON f.project = x.project AND f.entry = x.entry
  LEFT JOIN raw_entries r ON f.project = r.project AND f.entry = r.entry
)"""

FLATTEN_DOWNLOADS_SQL = select_from(FLAT_CTE, "SELECT * FROM flat")
INGEST_DOWNLOADS_SKIP_SQL = select_from(
    FLAT_CTE,
    """SELECT project, rel_path, length, 'existing' AS origin FROM raw_catalog
       UNION ALL
       SELECT project, target_path, length, download || '/' || day FROM decisions WHERE action = 'copied'""",
)
INGEST_REPORT_SQL = select_from(
    FLAT_CTE,
    """SELECT project, download, day, count(*) FILTER (WHERE action = 'copied') AS copied,
       count(DISTINCT entry) FILTER (WHERE action = 'skipped') AS skipped
       FROM decisions GROUP BY project, download, day""",
)
CHANGED_ASSETS_SQL = select_from(
    FLAT_CTE,
    """SELECT p.project, p.target_path, p.download, p.day, p.length, r.length AS existing_length
       FROM (SELECT *, row_number() OVER (PARTITION BY project, target_path ORDER BY download, day) AS rn FROM flat) p
       LEFT JOIN raw_catalog r ON p.project = r.project AND p.target_path = r.rel_path
       WHERE p.rn = 1 AND (r.length IS NULL OR r.length <> p.length)""",
)
STORAGE_BY_DOWNLOAD_SQL = select_from(
    FLAT_CTE,
    """SELECT project, download, kind, count(*) AS n_files, sum(length) AS bytes, count(DISTINCT day) AS n_days
       FROM delivered GROUP BY project, download, kind""",
)
DELIVERY_LAG_SQL = select_from(
    SEQUENCES_CTE,
    """, stamped AS (
         SELECT DISTINCT l.project, l.download, l.day, l.rel_path, l.modified_at, s.seq_start
         FROM log_files l JOIN sequences s ON l.project = s.project AND l.rel_path = s.rel_path
         WHERE s.seq_start IS NOT NULL AND l.day IS NOT NULL
       )
       SELECT project, rel_path, arg_min(download, download || chr(1) || day) AS first_download,
              arg_min(day, download || chr(1) || day) AS first_day,
              count(DISTINCT download || chr(1) || day) AS n_deliveries,
              date_diff('microsecond', min(seq_start), min(modified_at)) / 3600000000.0 AS lag_hours,
              count(DISTINCT download) > 1 AS late
       FROM stamped GROUP BY project, rel_path""",
)
INGEST_DOWNLOADS_OVERWRITE_SQL = select_from(
    FLAT_CTE,
    """, latest AS (
         SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, target_path ORDER BY download DESC, day DESC)
                               AS rn FROM flat) WHERE rn = 1
       )
       SELECT r.project, r.rel_path, r.length, 'existing' AS origin FROM raw_catalog r
       WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.project = r.project AND l.target_path = r.rel_path)
       UNION ALL
       SELECT project, target_path, length, download || '/' || day FROM latest""",
)
INGEST_DOWNLOADS_REPLACE_SQL = select_from(
    FLAT_CTE,
    """SELECT project, target_path AS rel_path, length, download || '/' || day AS origin
       FROM (SELECT *, min(download || chr(1) || day) OVER (PARTITION BY project, entry) AS first_key FROM flat)
       WHERE download || chr(1) || day = first_key""",
)
INGEST_REPLAY_BY_DAY_SQL = select_from(
    FLAT_CTE,
    """, deliveries AS (
         SELECT download, day, download || '/' || day AS delivery,
                CAST(row_number() OVER (ORDER BY download, day) AS BIGINT) AS step
         FROM (SELECT DISTINCT download, day FROM flat)
       ),
       present AS (
         SELECT project, rel_path, length, 'existing' AS origin, 0 AS from_step FROM raw_catalog
         UNION ALL
         SELECT d.project, d.target_path, d.length, d.download || '/' || d.day, s.step
         FROM decisions d JOIN deliveries s ON d.download = s.download AND d.day = s.day WHERE d.action = 'copied'
       ),
       all_steps AS (
         SELECT CAST(unnest(range(0, (SELECT coalesce(max(step), 0) FROM deliveries) + 1)) AS BIGINT) AS step
       )
       SELECT a.step, s.delivery, p.project, p.rel_path, p.length, p.origin
       FROM present p JOIN all_steps a ON a.step >= p.from_step LEFT JOIN deliveries s ON s.step = a.step""",
)
ROUTE_SEQUENCES_SQL = select_from(
    GROUPS_CTE + FLAT_CTE.replace("WITH delivered AS", ",\ndelivered AS", 1).replace("firsts", "entry_firsts"),
    """, earliest AS (
         SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, target_path ORDER BY download, day) AS rn
                        FROM flat) WHERE rn = 1
       )
       SELECT e.project, e.target_path AS source_path, g.seq_id, g.config_label,
              'raw_' || g.config_label || '/' || g.seq_id || '_UsedForMerge/'
              || regexp_replace(CASE WHEN contains(e.rel_path, '/') THEN substr(e.rel_path, length(e.entry) + 2)
                                     ELSE e.rel_path END, '_data\\.txt$', '_UsedForMerge_data.txt') AS target,
              e.length
       FROM earliest e JOIN groups g ON e.project = g.project AND e.entry = split_part(g.rel_path, '/', 1)""",
)
DUPLICATE_DELIVERIES_SQL = """
WITH copies AS (
  SELECT DISTINCT project, download, day, rel_path, CAST(octet_length(encode(content)) AS BIGINT) AS length,
         md5(encode(content)) AS digest
  FROM log_files WHERE day IS NOT NULL
  UNION ALL
  SELECT DISTINCT project, download, day, rel_path, length, md5(content) FROM image_files WHERE day IS NOT NULL
)
SELECT project, 'raw/' || rel_path AS target_path, count(DISTINCT download || chr(1) || day) AS n_copies,
       min(download || '/' || day) AS first_delivery, max(download || '/' || day) AS last_delivery,
       count(DISTINCT length) AS n_lengths, count(DISTINCT digest) > 1 AS differs
FROM copies GROUP BY project, rel_path HAVING count(DISTINCT download || chr(1) || day) > 1"""
GROWN_REDELIVERIES_SQL = (
    r"""
WITH log_copies AS (
  SELECT DISTINCT project, rel_path, download, day, content FROM log_files
  WHERE suffix(rel_path, '_data.txt') AND day IS NOT NULL
),
stamped AS (
  SELECT *, nullif(regexp_extract(rel_path, '^.*([0-9]{8}-[0-9]{6})', 1), '') AS seq_id FROM log_copies
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY project, rel_path ORDER BY download, day) AS r,
         count(DISTINCT download || chr(1) || day) OVER (PARTITION BY project, rel_path) AS n
  FROM stamped
  WHERE seq_id IS NOT NULL AND CAST(substr(seq_id, 14, 2) AS INTEGER) < 60
        AND try_strptime(seq_id, '%Y%m%d-%H%M%S') IS NOT NULL
),
ends AS (
  SELECT project, rel_path, CASE WHEN r = 1 THEN 'first' ELSE 'last' END AS copy, content
  FROM ranked WHERE n > 1 AND (r = 1 OR r = n)
)"""
    + frames_of("ends", "project, rel_path, copy")
    + """,
stats AS (
  SELECT project, rel_path, count(*) FILTER (WHERE copy = 'first') AS first_frames,
         count(*) FILTER (WHERE copy = 'last') AS last_frames,
         max(line_no) FILTER (WHERE copy = 'first') AS first_end
  FROM ends_frames GROUP BY project, rel_path
)
SELECT s.project, s.rel_path, s.first_frames, s.last_frames,
       (SELECT min(f.ts) FROM ends_frames f WHERE f.project = s.project AND f.rel_path = s.rel_path
         AND f.copy = 'last' AND f.line_no > coalesce(s.first_end, -1)) AS extra_first_ts
FROM stats s WHERE s.last_frames > s.first_frames"""
)

# Logs delivered again with other content, the final state of the streamed flags (stream_late_redeliveries).
LATE_REDELIVERIES_SQL = """
WITH copies AS (
  SELECT DISTINCT project, rel_path, download, day, download || '/' || day AS delivery, content FROM log_files
  WHERE suffix(rel_path, '_data.txt') AND day IS NOT NULL
),
firsts AS (
  SELECT project, rel_path, arg_min(delivery, download || chr(1) || day) AS first_delivery,
         arg_min(content, download || chr(1) || day) AS first_content, min(download || chr(1) || day) AS first_key
  FROM copies GROUP BY project, rel_path
)
SELECT c.project, c.rel_path, f.first_delivery,
       arg_min(c.delivery, c.download || chr(1) || c.day) AS changed_delivery,
       arg_min(prefix(c.content, f.first_content), c.download || chr(1) || c.day) AS grew
FROM copies c JOIN firsts f ON c.project = f.project AND c.rel_path = f.rel_path
WHERE c.download || chr(1) || c.day > f.first_key AND c.content <> f.first_content
GROUP BY c.project, c.rel_path, f.first_delivery"""
