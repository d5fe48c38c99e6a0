-- Squared Euclidean distance from every usable probe2 row to every centroid of set probe2-a.
WITH c AS (SELECT centroids FROM centroid_sets WHERE space = 'probe2' AND set_name = 'probe2-a'),
d AS (SELECT s.pid, list_transform(c.centroids, lambda cen: list_sum(list_transform(range(1, len(s.points) + 1), lambda a: (s.points[a] - cen[a]) * (s.points[a] - cen[a])))) AS ds
      FROM samples s JOIN spaces sp ON sp.space = s.space, c
      WHERE s.space = 'probe2' AND s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0),
e AS (SELECT pid, unnest(list_transform(ds, lambda v, j: {'j': j - 1, 'v': v})) AS e FROM d)
SELECT pid, e.j::INTEGER AS cluster_id, e.v AS sq_distance FROM e
