WITH l AS (
  SELECT batch_id, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM action_export_lines
),
s AS (
  SELECT batch_id, line_no, text, string_split(text, chr(9)) AS f
  FROM l WHERE text <> '' AND text <> 'user_id' || chr(9) || 'time' || chr(9) || 'action' || chr(9) || 'gender' || chr(9) || 'age' || chr(9) || 'os' || chr(9) || 'source'
),
r AS (
  SELECT *, CASE
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'user_id'
    WHEN NOT (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'time'
    WHEN lower(trim(f[3])) NOT IN ('view', 'like') THEN 'action'
    WHEN NOT ((f[4] = '\N' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
          AND (f[5] = '\N' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL))) THEN 'number'
    WHEN f[5] <> '\N' AND (TRY_CAST(f[5] AS INTEGER) < 0 OR TRY_CAST(f[5] AS INTEGER) > 150) THEN 'age'
  END AS reason
  FROM s
),
g AS (SELECT batch_id, text, min(line_no) AS line_no, any_value(f) AS f FROM r WHERE reason IS NULL GROUP BY batch_id, text)
SELECT batch_id, line_no, CAST(f[1] AS BIGINT) AS user_id, strptime(f[2], '%Y-%m-%d %H:%M:%S') AS time,
       lower(trim(f[3])) AS action,
       CASE WHEN f[4] = '\N' THEN NULL ELSE CAST(f[4] AS INTEGER) END AS gender,
       CASE WHEN f[5] = '\N' THEN NULL ELSE CAST(f[5] AS INTEGER) END AS age,
       CASE WHEN f[6] = '\N' THEN NULL ELSE f[6] END AS os,
       CASE WHEN f[7] = '\N' THEN NULL ELSE f[7] END AS source
FROM g
