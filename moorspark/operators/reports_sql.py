"""DuckDB SQL stating what the frame, group and sample reports return, used to test them."""

from moorspark.operators.samples_sql import GROUPS_CTE, RESAMPLE_CTE
from moorspark.sources.logs_sql import FRAMES_CTE, select_from

SEQUENCE_DURATIONS_SQL = select_from(
    FRAMES_CTE,
    """SELECT project, rel_path, seq_id, count(*) AS n_frames, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_s,
       date_diff('microsecond', strptime(seq_id, '%Y%m%d-%H%M%S'), min(ts)) / 1e6 AS lag_s
       FROM frames GROUP BY project, rel_path, seq_id""",
)
DUPLICATE_FRAME_LINES_SQL = select_from(
    FRAMES_CTE,
    """SELECT project, rel_path, token, payload, count(*) AS n_lines, min(line_no) AS first_line_no
       FROM frames GROUP BY project, rel_path, token, payload HAVING count(*) > 1""",
)
BUSIEST_SECONDS_SQL = select_from(
    FRAMES_CTE,
    """SELECT project, CAST(rank AS INTEGER) AS rank, second, n_frames FROM (
         SELECT project, second, n_frames,
                row_number() OVER (PARTITION BY project ORDER BY n_frames DESC, second) AS rank
         FROM (SELECT project, substr(token, 1, 15) AS second, count(*) AS n_frames FROM frames GROUP BY 1, 2)
       ) WHERE rank <= 10""",
)
FRAMES_PER_DAY_SQL = select_from(
    RESAMPLE_CTE,
    """SELECT project, config_label, CAST(ts AS DATE) AS day, count(*) AS n_frames,
       count(DISTINCT rel_path) AS n_sequences, count(DISTINCT bucket_index) AS n_samples
       FROM sample_frames GROUP BY 1, 2, 3""",
)
RECORDING_GAPS_SQL = select_from(
    RESAMPLE_CTE,
    """SELECT project, config_label, prev_ts AS gap_start, ts AS gap_end,
       date_diff('microsecond', prev_ts, ts) / 1e6 AS gap_s_observed, rel_path AS after_rel_path
       FROM (SELECT *, lag(ts) OVER (PARTITION BY project, config_label ORDER BY ts, rel_path, line_no) AS prev_ts
             FROM sample_frames)
       WHERE date_diff('microsecond', prev_ts, ts) / 1e6 > 3600""",
)
SETTINGS_CHANGE_POINTS_SQL = select_from(
    GROUPS_CTE,
    """SELECT project, rel_path, seq_start, prev_label, config_label FROM (
         SELECT *, lag(config_label) OVER (PARTITION BY project ORDER BY seq_start, rel_path) AS prev_label FROM groups
       ) WHERE prev_label IS NULL OR prev_label <> config_label""",
)
CONFIG_RUNS_SQL = select_from(
    GROUPS_CTE,
    """SELECT project, CAST(run_no AS BIGINT) AS run_no, min(config_label) AS config_label, min(seq_start) AS first_start,
       max(seq_start) AS last_start, count(*) AS n_sequences FROM (
         SELECT *, sum(CASE WHEN prev_label IS NULL OR prev_label <> config_label THEN 1 ELSE 0 END)
                   OVER (PARTITION BY project ORDER BY seq_start, rel_path ROWS UNBOUNDED PRECEDING) AS run_no
         FROM (SELECT *, lag(config_label) OVER (PARTITION BY project ORDER BY seq_start, rel_path) AS prev_label
               FROM groups)
       ) GROUP BY project, run_no""",
)
