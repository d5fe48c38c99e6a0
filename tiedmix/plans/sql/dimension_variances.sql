-- Count, mean and population variance of every dimension per layout over usable rows.
WITH u AS (
  SELECT s.space, s.points FROM samples s JOIN spaces sp ON sp.space = s.space
  WHERE s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0),
cells AS (SELECT space, unnest(range(len(points))) AS dim_idx, unnest(points) AS value FROM u)
SELECT space, dim_idx::INTEGER AS dim_idx, count(*)::BIGINT AS n_points, avg(value) AS mean, var_pop(value) AS variance
FROM cells GROUP BY space, dim_idx
