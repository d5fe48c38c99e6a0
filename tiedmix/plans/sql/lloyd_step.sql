-- One k-means round from set probe2-a: rows per centroid, new centroid (old when empty) and squared shift.
WITH c AS (SELECT centroids FROM centroid_sets WHERE space = 'probe2' AND set_name = 'probe2-a'),
lab AS (SELECT s.points, list_position(list_transform(c.centroids, lambda cen: list_sum(list_transform(range(1, len(s.points) + 1), lambda a: (s.points[a] - cen[a]) * (s.points[a] - cen[a])))), list_min(list_transform(c.centroids, lambda cen: list_sum(list_transform(range(1, len(s.points) + 1), lambda a: (s.points[a] - cen[a]) * (s.points[a] - cen[a])))))) - 1 AS cid
        FROM samples s JOIN spaces sp ON sp.space = s.space, c WHERE s.space = 'probe2' AND s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0),
cells AS (SELECT cid, unnest(range(len(points))) AS pos, unnest(points) AS v FROM lab),
per_cell AS (SELECT cid, pos, avg(v) AS v, count(*) AS n FROM cells GROUP BY cid, pos),
agg AS (SELECT cid, max(n) AS n, list(v ORDER BY pos) AS centroid FROM per_cell GROUP BY cid),
idx AS (SELECT unnest(range(len(centroids))) AS cid, centroids FROM c),
res AS (SELECT idx.cid, coalesce(agg.n, 0) AS n, coalesce(agg.centroid, idx.centroids[idx.cid + 1]) AS centroid,
               idx.centroids[idx.cid + 1] AS old FROM idx LEFT JOIN agg ON agg.cid = idx.cid)
SELECT cid::INTEGER AS cluster_id, n::BIGINT AS n_points, centroid,
       list_sum(list_transform(range(1, len(old) + 1), lambda a: (centroid[a] - old[a]) * (centroid[a] - old[a]))) AS shift
FROM res
