-- Container log events: one per logical line, partial entries joined, offset of the first entry's first byte.
WITH l AS (
  SELECT host, path, line_no, line, starts_with(line, '{') AS is_json,
         regexp_matches(line, '^(\S+) (stdout|stderr) ([FP]) (.*)$') AS plain_ok,
         strlen(line) + 1 AS nbytes
  FROM log_lines
), p AS (
  SELECT *,
    CASE WHEN is_json AND json_valid(line) THEN json_extract_string(line, '$.log') END AS log,
    CASE WHEN is_json AND json_valid(line) THEN json_extract_string(line, '$.time')
         WHEN NOT is_json AND plain_ok THEN regexp_extract(line, '^(\S+) (stdout|stderr) ([FP]) (.*)$', 1) END AS time_text,
    CASE WHEN is_json AND json_valid(line) THEN json_extract_string(line, '$.stream')
         WHEN NOT is_json AND plain_ok THEN regexp_extract(line, '^(\S+) (stdout|stderr) ([FP]) (.*)$', 2) END AS stream
  FROM l
), q AS (
  SELECT *,
    timezone('UTC', try_cast(regexp_replace(time_text, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) AS ts,
    CASE WHEN is_json THEN log IS NOT NULL ELSE plain_ok END AS ok0,
    CASE WHEN is_json THEN NOT ends_with(log, chr(10))
         WHEN plain_ok THEN regexp_extract(line, '^(\S+) (stdout|stderr) ([FP]) (.*)$', 3) = 'P' END AS partial0,
    CASE WHEN is_json THEN CASE WHEN ends_with(log, chr(10)) THEN log[1:-2] ELSE log END
         WHEN plain_ok THEN regexp_extract(line, '^(\S+) (stdout|stderr) ([FP]) (.*)$', 4) END AS piece
  FROM p
), e AS (
  SELECT *, coalesce(ok0 AND ts IS NOT NULL, false) AS ok, coalesce(partial0, false) AS partial FROM q
), s AS (
  SELECT *, coalesce(sum(nbytes) OVER (PARTITION BY path ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS log_offset
  FROM e
), u AS (
  SELECT *, coalesce(max(CASE WHEN NOT partial THEN line_no END) OVER (
      PARTITION BY path, stream ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS after
  FROM s WHERE ok AND stream IS NOT NULL
), g AS (
  SELECT path, stream, after, arg_min(ts, line_no) AS ts, string_agg(piece, '' ORDER BY line_no) AS message,
         arg_min(log_offset, line_no) AS log_offset, arg_min(host, line_no) AS host, min(line_no) AS line_no,
         arg_max(partial, line_no) AS open
  FROM u GROUP BY path, stream, after
)
SELECT ts, message, stream, CAST(log_offset AS BIGINT) AS log_offset, path AS log_file_path, host, line_no
FROM g WHERE NOT open
