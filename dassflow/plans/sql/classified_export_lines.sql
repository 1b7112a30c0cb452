-- Export lines tagged as header (line 1 of its file, or a copy of it), blank or data.
-- Data lines are checked against the field names of their file's header line.
export_text AS (
  SELECT file_name, line_no, line,
    CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
    suffix(line, chr(13)) AS crlf
  FROM response_lines
),
export_kinds AS (
  SELECT l.file_name, l.line_no, l.text, l.crlf, string_split(h.text, chr(9)) AS names,
    CASE WHEN l.line_no = 1 OR l.text = h.text THEN 'header' WHEN l.text = '' THEN 'blank' ELSE 'data' END AS kind
  FROM export_text l JOIN export_text h ON h.file_name = l.file_name AND h.line_no = 1
),
export_fields AS (
  SELECT *, CASE WHEN kind = 'data' THEN string_split(text, chr(9)) END AS f FROM export_kinds
),
export_checked AS (
  SELECT *,
    CASE WHEN kind = 'data' AND len(f) = len(names) THEN
      list_position(
        list_transform(f, lambda v, i:
          CASE names[i]
            WHEN 'response_id' THEN regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
            WHEN 'submitted_at' THEN v = '' OR (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                                AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
            WHEN 'country' THEN true
            WHEN 'major' THEN true
            WHEN 'client_version' THEN true
            ELSE v = '' OR (regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)
          END = false),
        true)
    END AS first_bad
  FROM export_fields
),
export_classified AS (
  SELECT file_name, line_no, text, crlf, kind, f, names,
    CASE WHEN kind <> 'data' THEN NULL
         WHEN len(f) <> len(names) THEN 'field_count'
         WHEN first_bad > 0 THEN 'bad_value' END AS reason,
    CASE WHEN kind = 'data' AND len(f) = len(names) AND first_bad > 0 THEN names[first_bad] END AS "column"
  FROM export_checked
)
