-- Diagonal cells of each layout's per-dimension population variances.
WITH u AS (
  SELECT s.space, s.points FROM samples s JOIN spaces sp ON sp.space = s.space
  WHERE s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0),
cells AS (SELECT space, unnest(range(len(points))) AS a, unnest(points) AS value FROM u)
SELECT space, a::INTEGER AS row_idx, a::INTEGER AS col_idx, var_pop(value) AS val FROM cells GROUP BY space, a
