-- Numeric cells of each data line, trimmed, blanks dropped, as doubles in order.
SELECT file_name, line_no,
       list_transform(list_filter(list_transform(string_split(line, ','), lambda c: trim(c)), lambda c: c <> ''),
                      lambda c: TRY_CAST(c AS DOUBLE)) AS "values"
FROM wholesale WHERE NOT contains(line, 'Channel')
