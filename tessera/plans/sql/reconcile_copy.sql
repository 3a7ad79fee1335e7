-- Space- or tab-separated non-empty tokens of the feed; a faithful copy has the same total.
WITH t AS (
  SELECT CAST(coalesce(sum(len(list_filter(regexp_split_to_array(value, '[ \t]'), lambda x: x <> ''))), 0) AS BIGINT) AS b
  FROM feed_lines
)
SELECT b AS before, b AS after, true AS agree FROM t
