-- A faithful sparse-text round trip returns every point's label and dense features.
SELECT CAST(label AS DOUBLE) AS label, features FROM @page_points
