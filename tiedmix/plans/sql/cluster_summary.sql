-- Size and within-group squared error per label, and per-layout totals with a NULL label.
WITH u AS (
  SELECT l.space, l.cluster_id, l.points FROM labelled_samples l JOIN spaces sp ON sp.space = l.space
  WHERE l.cluster_id IS NOT NULL AND l.points IS NOT NULL AND len(list_filter(l.points, lambda v: v IS NULL)) = 0
    AND len(l.points) = sp.dim AND len(list_filter(l.points, lambda v: isnan(v) OR isinf(v))) = 0),
cells AS (SELECT space, cluster_id, unnest(range(len(points))) AS pos, unnest(points) AS v FROM u),
per_cell AS (SELECT space, cluster_id, pos, avg(v) AS v, count(*) AS n FROM cells GROUP BY space, cluster_id, pos),
means AS (SELECT space, cluster_id, max(n)::BIGINT AS n_points, list(v ORDER BY pos) AS cluster_avg
          FROM per_cell GROUP BY space, cluster_id),
err AS (SELECT u.space, u.cluster_id, list_sum(list_transform(range(1, len(u.points) + 1), lambda a: (u.points[a] - m.cluster_avg[a]) * (u.points[a] - m.cluster_avg[a]))) AS sq
        FROM u JOIN means m ON m.space = u.space AND m.cluster_id = u.cluster_id),
grp AS (SELECT space, cluster_id, count(*)::BIGINT AS n_points, sum(sq) AS sse FROM err GROUP BY space, cluster_id)
SELECT space, cluster_id::INTEGER AS cluster_id, n_points, sse FROM grp
UNION ALL
SELECT space, NULL::INTEGER, sum(n_points)::BIGINT, sum(sse) FROM grp GROUP BY space
