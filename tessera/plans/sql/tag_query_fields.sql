-- mobile = WT.MO, else WT.mobile; app_name = WT.a_nm; last duplicate wins; lines with 15 tokens only.
WITH t AS (
  SELECT file_name, line_no, list_filter(regexp_split_to_array(line, ' +'), lambda x: x <> '') AS tok
  FROM tag_log
), p AS (
  SELECT file_name, line_no,
         list_transform(list_filter(list_transform(string_split(tok[8], '&'), lambda x: string_split(x, '=')),
                                    lambda a: len(a) = 2),
                        lambda a: {'k': a[1], 'v': a[2]}) AS pairs
  FROM t WHERE len(tok) = 15
)
SELECT file_name, line_no,
       CASE WHEN len(list_filter(pairs, lambda x: x.k = 'WT.MO')) > 0 THEN list_filter(pairs, lambda x: x.k = 'WT.MO')[-1].v
            WHEN len(list_filter(pairs, lambda x: x.k = 'WT.mobile')) > 0 THEN list_filter(pairs, lambda x: x.k = 'WT.mobile')[-1].v
       END AS mobile,
       CASE WHEN len(list_filter(pairs, lambda x: x.k = 'WT.a_nm')) > 0 THEN list_filter(pairs, lambda x: x.k = 'WT.a_nm')[-1].v
       END AS app_name
FROM p
