-- Data cells of each file named by that file's first line, kept as written text.
WITH h AS (SELECT file_name, arg_min(line, line_no) AS h, min(line_no) AS h_no FROM wholesale GROUP BY file_name),
hn AS (SELECT file_name, h_no, list_transform(string_split(h, ','), lambda c: trim(c)) AS names FROM h),
d AS (
  SELECT w.file_name, w.line_no, string_split(w.line, ',') AS cells, hn.names
  FROM wholesale w JOIN hn USING (file_name)
  WHERE NOT contains(w.line, 'Channel') AND w.line_no <> hn.h_no AND len(string_split(w.line, ',')) = 8
)
SELECT file_name, line_no,
       cells[list_position(names, 'Channel')] AS "Channel", cells[list_position(names, 'Region')] AS "Region",
       cells[list_position(names, 'Fresh')] AS "Fresh", cells[list_position(names, 'Dairy')] AS "Dairy",
       cells[list_position(names, 'Grocery')] AS "Grocery", cells[list_position(names, 'Frozen')] AS "Frozen",
       cells[list_position(names, 'Household')] AS "Household", cells[list_position(names, 'Deli')] AS "Deli"
FROM d
