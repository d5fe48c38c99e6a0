-- Every probe2 samples row with the 0-based index of its nearest centroid of set probe2-a (NULL when unusable).
WITH c AS (SELECT centroids FROM centroid_sets WHERE space = 'probe2' AND set_name = 'probe2-a'),
d AS (SELECT s.*, CASE WHEN s.space = 'probe2' AND s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0 THEN list_transform(c.centroids, lambda cen: list_sum(list_transform(range(1, len(s.points) + 1), lambda a: (s.points[a] - cen[a]) * (s.points[a] - cen[a])))) END AS ds
      FROM samples s JOIN spaces sp ON sp.space = s.space, c WHERE s.space = 'probe2')
SELECT pid, space, source, points, measured_at, loaded_at, (list_position(ds, list_min(ds)) - 1)::INTEGER AS cluster_id FROM d
