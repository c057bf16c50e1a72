"""DuckDB SQL stating what grouping, re-sampling and metadata return, used to test them.

Built on the log chains of ``moorspark.sources.logs_sql``; the tables are views under their names.
"""

from moorspark.functions.settings import ACQ_FIELDS, GROUP_FIELDS
from moorspark.sources.logs_sql import ACQ_CTE, HEADERS_PART, acq_out, hw_out, select_from

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LETTERS = 7


def _label_sql(index: str) -> str:
    """SQL for the group label of a zero-based index: a..z, aa, ab, ..."""
    sizes = [26**k for k in range(1, _LETTERS + 1)]
    starts = [sum(sizes[:k]) for k in range(1, _LETTERS)]
    shorter = " + ".join(f"(CASE WHEN {index} >= {s} THEN {z} ELSE 0 END)" for s, z in zip(starts, sizes))
    letters = "1 + " + " + ".join(f"(CASE WHEN {index} >= {s} THEN 1 ELSE 0 END)" for s in starts)
    rest = f"({index} - ({shorter}))"
    parts = [
        f"(CASE WHEN ({letters}) > {p} THEN chr(97 + CAST(({rest} // {26**p}) % 26 AS INTEGER)) ELSE '' END)"
        for p in reversed(range(_LETTERS))
    ]
    return " || ".join(parts)


_FIELD_LIST = ",\n         ".join(f"nullif(f[{i + 1}], '') AS {name}" for i, name in enumerate(ACQ_FIELDS))
_KEY_LIST = ", ".join(
    f"CASE WHEN regexp_matches({n}, '{_NUMBER}') THEN 'n:' || CAST(CAST({n} AS DOUBLE) AS VARCHAR) "
    f"ELSE 't:' || {n} END AS k_{n}"
    for n in GROUP_FIELDS
)
_KEYS = ", ".join(f"k_{n}" for n in GROUP_FIELDS)

# Kept sequences, their last settings row and their group (config_groups).
GROUPS_CTE = ACQ_CTE + f""",
acq AS (
  SELECT project, rel_path, seq_id, seq_start, line_no,
         {_FIELD_LIST}
  FROM acq_fields
),
kept AS (
  SELECT s.project, s.rel_path, s.seq_id, s.seq_start
  FROM sequences s JOIN deployments d ON s.project = d.project
  WHERE s.seq_start IS NOT NULL AND s.seq_start > d.start_at
),
last_acq AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project, rel_path ORDER BY line_no DESC) AS rn FROM acq
  ) WHERE rn = 1
),
keyed AS (
  SELECT k.project, k.rel_path, k.seq_id, k.seq_start, {_KEY_LIST}
  FROM kept k JOIN last_acq a ON k.project = a.project AND k.rel_path = a.rel_path
),
firsts AS (
  SELECT project, {_KEYS}, min(seq_start) AS first_start,
         min(rel_path) FILTER (WHERE rn = 1) AS first_path
  FROM (SELECT *, row_number() OVER (PARTITION BY project, {_KEYS} ORDER BY seq_start, rel_path) AS rn FROM keyed)
  GROUP BY project, {_KEYS}
),
numbered AS (
  SELECT project, {_KEYS},
         CAST(row_number() OVER (PARTITION BY project ORDER BY first_start, first_path) - 1 AS INTEGER) AS config_index
  FROM firsts
),
groups AS (
  SELECT k.project, k.rel_path, k.seq_id, k.seq_start, n.config_index, {_label_sql('n.config_index')} AS config_label
  FROM keyed k JOIN numbered n ON k.project = n.project
   AND {" AND ".join(f"k.k_{n} IS NOT DISTINCT FROM n.k_{n}" for n in GROUP_FIELDS)}
)"""

# Frames placed in their time buckets (resample_frames).
RESAMPLE_CTE = GROUPS_CTE + r""",
steps AS (
  SELECT DISTINCT project, config_label, step_hours, CAST(trunc(step_hours * 3600000000) AS BIGINT) AS step_us
  FROM step_settings WHERE trunc(step_hours * 3600000000) >= 1000000
),
offsets AS (
  SELECT f.project, g.config_label, f.rel_path, f.line_no, f.token, f.ts, s.step_us, d.start_at,
         date_diff('microsecond', d.start_at, f.ts) AS off
  FROM frames f
  JOIN groups g ON f.project = g.project AND f.rel_path = g.rel_path
  JOIN deployments d ON f.project = d.project
  JOIN steps s ON g.project = s.project AND g.config_label = s.config_label
),
buckets AS (
  SELECT *, CASE WHEN off >= 0 THEN off // step_us ELSE -((-off) // step_us) END AS bucket_index FROM offsets
),
sample_frames AS (
  SELECT project, config_label, rel_path, line_no, token, ts, bucket_index,
         start_at + to_microseconds(bucket_index * step_us) AS bucket_start,
         strftime(start_at + to_microseconds(bucket_index * step_us), '%Y%m%d-%H%M%S') || '_Merged' AS sample
  FROM buckets
),
summary AS (
  SELECT project, config_label, bucket_index, min(bucket_start) AS bucket_start, min(sample) AS filename,
         count(*) AS n_frames, count(*) - 1 AS endimg,
         first(token ORDER BY rel_path, line_no) AS first_token,
         substr(first(token ORDER BY rel_path, line_no), 1, 15) AS sampledatetime
  FROM sample_frames GROUP BY project, config_label, bucket_index
)"""

# Project dimensions: calibration, cruise and attributes.
DIMENSIONS_CTE = RESAMPLE_CTE + r""",
config_lines AS (
  SELECT project, rel_path, regexp_extract(rel_path, '[^/]*$') AS name, i AS line_no, parts[i + 1] AS line
  FROM (SELECT project, rel_path, string_split_regex(CAST(content AS VARCHAR), '\\x0D\\x0A|\\x0D|\\x0A') AS parts
        FROM config_files), unnest(range(len(parts))) AS r(i)
),
hw_lines AS (
  SELECT project, rel_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS line
  FROM config_lines WHERE prefix(name, 'HW') AND suffix(name, '.txt')
),
hw_keys AS (
  SELECT project, rel_path, line_no,
         CASE WHEN contains(line, 'Pixel_Size = ') THEN 'pixelsize' WHEN contains(line, 'Exp = ') THEN 'exp'
              WHEN contains(line, 'Image_volume = ') THEN 'volimage' WHEN contains(line, 'Aa = ') THEN 'aa' END AS key,
         TRY_CAST(regexp_replace(split_part(line, '=', 2), '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
  FROM hw_lines
),
calibration AS (
  SELECT p.project,
    (list(value ORDER BY rel_path, line_no) FILTER (WHERE key = 'pixelsize'))[-1] / 1000.0 AS pixelsize,
    (list(value ORDER BY rel_path, line_no) FILTER (WHERE key = 'exp'))[-1] AS exp,
    (list(value ORDER BY rel_path, line_no) FILTER (WHERE key = 'volimage'))[-1] AS volimage,
    (list(value ORDER BY rel_path, line_no) FILTER (WHERE key = 'aa'))[-1] / 1000000.0 AS aa
  FROM (SELECT DISTINCT project FROM config_files) p LEFT JOIN hw_keys h ON p.project = h.project
  GROUP BY p.project
),
cruise_found AS (
  SELECT project,
    (list(regexp_replace(split_part(line, '=', 2), '^\s+|\s+$', '', 'g') ORDER BY rel_path, line_no))[-1] AS cruise
  FROM config_lines WHERE prefix(name, 'cruise') AND suffix(name, '.txt') AND contains(line, 'acron=')
  GROUP BY project
),
cruises AS (
  SELECT p.project, coalesce(c.cruise, 'UNKNOWN') AS cruise
  FROM (SELECT project FROM deployments UNION SELECT project FROM config_files) p
  LEFT JOIN cruise_found c ON p.project = c.project
),
attributes AS (
  SELECT project,
    CASE WHEN regexp_matches(project, '_([0-9]+)m$') THEN CAST(regexp_extract(project, '_([0-9]+)m$', 1) AS DOUBLE)
         ELSE TRY_CAST(regexp_replace(depth_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS constantdepth,
    CASE WHEN contains(project, 'uvp6_sn') AND suffix(project, 'm')
         THEN 'Mooring_' || array_to_string(string_split(project, '_')[-2:], '_') ELSE station_text END AS stationid
  FROM deployments
)"""

FILTER_AFTER_START_SQL = select_from(GROUPS_CTE, "SELECT * FROM kept")
CONFIG_GROUPS_SQL = select_from(GROUPS_CTE, "SELECT * FROM groups")
SCAN_ACQ_CONFIG_SQL = select_from(GROUPS_CTE, "SELECT * FROM acq")
RESAMPLE_FRAMES_SQL = select_from(RESAMPLE_CTE, "SELECT * FROM sample_frames")
SAMPLE_SUMMARY_SQL = select_from(RESAMPLE_CTE, "SELECT * FROM summary")
BUCKET_COUNTS_SQL = select_from(
    RESAMPLE_CTE,
    """SELECT project, config_label, count(DISTINCT bucket_index) AS n_buckets, count(*) AS n_frames,
       min(bucket_start) AS first_bucket_start, max(bucket_start) AS last_bucket_start
       FROM sample_frames GROUP BY project, config_label""",
)
SCAN_CALIBRATION_SQL = select_from(DIMENSIONS_CTE, "SELECT * FROM calibration")
SCAN_CRUISE_SQL = select_from(DIMENSIONS_CTE, "SELECT * FROM cruises")
PROJECT_ATTRIBUTES_SQL = select_from(DIMENSIONS_CTE, "SELECT * FROM attributes")
SAMPLE_METADATA_SQL = select_from(
    DIMENSIONS_CTE,
    """SELECT s.project, s.config_label, c.cruise, 'mooring' AS ship, s.filename,
       c.cruise || '_' || strftime(s.bucket_start, '%Y%m%d') AS profileid, CAST(NULL AS DOUBLE) AS bottomdepth,
       CAST(NULL AS VARCHAR) AS ctdrosettefilename, d.latitude, d.longitude, CAST(0 AS BIGINT) AS firstimage,
       k.volimage, k.aa, k.exp, CAST(NULL AS VARCHAR) AS dn, CAST(NULL AS DOUBLE) AS winddir,
       CAST(NULL AS DOUBLE) AS windspeed, CAST(NULL AS DOUBLE) AS seastate, CAST(NULL AS DOUBLE) AS nebuloussness,
       CAST(NULL AS VARCHAR) AS comment, s.endimg, CAST(NULL AS VARCHAR) AS yoyo, a.stationid, 'T' AS sampletype,
       CAST(3600 AS BIGINT) AS integrationtime, CAST(NULL AS VARCHAR) AS argoid, k.pixelsize, s.sampledatetime,
       a.constantdepth
       FROM summary s JOIN deployments d ON s.project = d.project
       LEFT JOIN cruises c ON s.project = c.project
       LEFT JOIN calibration k ON s.project = k.project
       LEFT JOIN attributes a ON s.project = a.project""",
)
TIME_COVERAGE_SQL = select_from(
    GROUPS_CTE,
    """SELECT project, strftime(min(seq_start), '%Y-%m-%d %H:%M:%S') AS first_start,
       strftime(max(seq_start), '%Y-%m-%d %H:%M:%S') AS last_start, count(*) AS n_sequences
       FROM sequences WHERE seq_start IS NOT NULL GROUP BY project""",
)

_DRIFT_VALUES = "\n  UNION ALL\n".join(
    f"""  SELECT k.project, '{n}' AS setting, k.rel_path, k.seq_id, a.{n} AS value,
         CASE WHEN regexp_matches(a.{n}, '{_NUMBER}') THEN 'n:' || CAST(CAST(a.{n} AS DOUBLE) AS VARCHAR)
              ELSE 't:' || a.{n} END AS k
  FROM kept k JOIN last_acq a ON k.project = a.project AND k.rel_path = a.rel_path WHERE a.{n} IS NOT NULL"""
    for n in GROUP_FIELDS
)
CONFIG_DRIFT_SQL = select_from(
    GROUPS_CTE,
    f""", setting_values AS (
{_DRIFT_VALUES}
       ),
       drifting AS (SELECT project, setting FROM setting_values GROUP BY project, setting HAVING count(DISTINCT k) > 1)
       SELECT v.project, v.setting, v.rel_path, v.seq_id, v.value
       FROM setting_values v JOIN drifting d ON v.project = d.project AND v.setting = d.setting""",
)
SAMPLE_FRAME_RATE_SQL = select_from(
    RESAMPLE_CTE,
    """SELECT f.project, f.config_label, f.sample, count(*) AS n_frames,
       date_diff('microsecond', min(f.ts), max(f.ts)) / 1000000.0 AS span_s,
       count(*) / s.step_hours AS frames_per_hour,
       date_diff('microsecond', min(f.ts), max(f.ts)) / 1000000.0 / (s.step_hours * 3600) AS fill
       FROM sample_frames f JOIN steps s ON f.project = s.project AND f.config_label = s.config_label
       GROUP BY f.project, f.config_label, f.sample, s.step_hours""",
)
STEP_SWEEP_SQL = select_from(
    RESAMPLE_CTE,
    """, swept AS (
         SELECT f.project, g.config_label, f.ts, d.start_at, unnest([0.5, 1.0, 6.0, 24.0]) AS step_hours
         FROM frames f
         JOIN groups g ON f.project = g.project AND f.rel_path = g.rel_path
         JOIN deployments d ON f.project = d.project
       ),
       offsets_by_step AS (
         SELECT project, config_label, step_hours, date_diff('microsecond', start_at, ts) AS off,
                CAST(trunc(step_hours * 3600000000) AS BIGINT) AS step_us
         FROM swept
       ),
       per_bucket AS (
         SELECT project, config_label, step_hours,
                CASE WHEN off >= 0 THEN off // step_us ELSE -((-off) // step_us) END AS b, count(*) AS n
         FROM offsets_by_step GROUP BY ALL
       )
       SELECT project, config_label, step_hours, count(*) AS n_samples, min(n) AS min_frames, max(n) AS max_frames,
              sum(n) / count(*) AS mean_frames
       FROM per_bucket GROUP BY project, config_label, step_hours""",
)
CALIBRATION_GAPS_SQL = select_from(
    DIMENSIONS_CTE,
    """SELECT d.project, x.field
       FROM deployments d
       LEFT JOIN calibration k ON d.project = k.project
       LEFT JOIN cruises c ON d.project = c.project
       LEFT JOIN attributes a ON d.project = a.project,
       LATERAL (SELECT unnest([
         CASE WHEN k.pixelsize IS NULL THEN 'pixelsize' END, CASE WHEN k.exp IS NULL THEN 'exp' END,
         CASE WHEN k.volimage IS NULL THEN 'volimage' END, CASE WHEN k.aa IS NULL THEN 'aa' END,
         CASE WHEN coalesce(c.cruise, 'UNKNOWN') = 'UNKNOWN' THEN 'cruise' END,
         CASE WHEN d.latitude IS NULL THEN 'latitude' END, CASE WHEN d.longitude IS NULL THEN 'longitude' END,
         CASE WHEN a.constantdepth IS NULL THEN 'constantdepth' END,
         CASE WHEN a.stationid IS NULL THEN 'stationid' END]) AS field) x
       WHERE x.field IS NOT NULL""",
)

# Lines of every merged sample log (write_samples).
MERGED_CTE = RESAMPLE_CTE + HEADERS_PART + rf""",
header_sources AS (
  SELECT project, config_label, coalesce(list_sort(list(rel_path))[2], list_sort(list(rel_path))[1]) AS rel_path
  FROM groups GROUP BY project, config_label
),
group_headers AS (
  SELECT s.project, s.config_label,
         CASE WHEN h.layout = '2023' THEN {hw_out("h.hw")} ELSE h.hw END AS hw,
         CASE WHEN h.layout = '2023' THEN {acq_out("h.acq")} ELSE h.acq END AS acq
  FROM header_sources s JOIN headers h ON s.project = h.project AND s.rel_path = h.rel_path
),
sample_lines AS (
  SELECT f.project, f.config_label, f.sample, f.token,
         f.token || ',' || p.payload AS text,
         row_number() OVER (PARTITION BY f.project, f.config_label, f.sample ORDER BY f.rel_path, f.line_no) - 1 AS k
  FROM sample_frames f JOIN frames p ON f.project = p.project AND f.rel_path = p.rel_path AND f.line_no = p.line_no
),
merged_lines AS (
  SELECT s.project, s.config_label, s.sample, x.line_no, x.line
  FROM (SELECT DISTINCT project, config_label, sample FROM sample_frames) s
  JOIN group_headers g ON s.project = g.project AND s.config_label = g.config_label,
  LATERAL (SELECT unnest([0, 1, 2]) AS line_no, unnest([g.hw, '', g.acq]) AS line) x
  UNION ALL
  SELECT project, config_label, sample, 3 + 2 * k, '' FROM sample_lines
  UNION ALL
  SELECT project, config_label, sample, 4 + 2 * k, text FROM sample_lines
)"""

WRITE_SAMPLES_SQL = select_from(
    MERGED_CTE,
    """SELECT project, config_label, sample, 'raw_' || config_label || '/' || sample || '/' || sample || '_data.txt'
       AS path, CAST(line_no AS BIGINT) AS line_no, line FROM merged_lines""",
)
SCAN_MERGED_FRAMES_SQL = select_from(
    MERGED_CTE,
    """SELECT project, config_label, sample, CAST(4 + 2 * k AS BIGINT) AS line_no, token FROM sample_lines""",
)

# Frames per sample, the final state of the streamed counts (stream_sample_counts).
SAMPLE_COUNTS_SQL = select_from(
    RESAMPLE_CTE,
    """SELECT project, config_label, bucket_index, min(bucket_start) AS bucket_start, count(*) AS n_frames
       FROM sample_frames GROUP BY project, config_label, bucket_index""",
)
