-- Uploaded lines whose field count differs from their file's header.
WITH d AS (
  SELECT file_name, CASE WHEN contains(line, ';') THEN ';' ELSE ',' END AS delim FROM upload_lines WHERE line_no = 1
),
l AS (SELECT u.file_name, u.line_no, u.line, d.delim FROM upload_lines u JOIN d USING (file_name)),
c AS (SELECT file_name, line_no, CASE WHEN contains(regexp_replace(line, '"([^"]|"")*"', '', 'g'), '"') THEN NULL ELSE CAST(len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), delim)) AS INTEGER) END AS fields FROM l),
e AS (SELECT file_name, fields AS expected FROM c JOIN upload_lines USING (file_name, line_no) WHERE line_no = 1)
SELECT c.file_name, c.line_no, c.fields, e.expected FROM c JOIN e USING (file_name)
WHERE c.line_no > 1 AND (c.fields IS NULL OR c.fields <> e.expected)
