-- Per layout, the label means concatenated in ascending label order.
WITH u AS (
  SELECT l.space, l.cluster_id, l.points FROM labelled_samples l JOIN spaces sp ON sp.space = l.space
  WHERE l.cluster_id IS NOT NULL AND l.points IS NOT NULL AND len(list_filter(l.points, lambda v: v IS NULL)) = 0
    AND len(l.points) = sp.dim AND len(list_filter(l.points, lambda v: isnan(v) OR isinf(v))) = 0),
cells AS (SELECT space, cluster_id, unnest(range(len(points))) AS pos, unnest(points) AS v FROM u),
per_cell AS (SELECT space, cluster_id, pos, avg(v) AS v, count(*) AS n FROM cells GROUP BY space, cluster_id, pos),
means AS (SELECT space, cluster_id, max(n)::BIGINT AS n_points, list(v ORDER BY pos) AS cluster_avg
          FROM per_cell GROUP BY space, cluster_id)
SELECT space, count(*)::BIGINT AS n_arrays, flatten(list(cluster_avg ORDER BY cluster_id)) AS means_vec
FROM means GROUP BY space
