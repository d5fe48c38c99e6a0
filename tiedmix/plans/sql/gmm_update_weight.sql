-- Per layout: counted membership rows, weights N_j/N and membership-weighted means.
WITH r AS (SELECT space, data_point AS x, cluster_membership AS z FROM memberships
       WHERE data_point IS NOT NULL AND cluster_membership IS NOT NULL
         AND len(list_filter(data_point, lambda v: v IS NULL)) = 0 AND len(list_filter(cluster_membership, lambda v: v IS NULL)) = 0),
n AS (SELECT space, count(*) AS n FROM r GROUP BY space),
zc AS (SELECT space, x, unnest(range(len(z))) AS j, unnest(z) AS zj FROM r),
nj AS (SELECT space, j, sum(zj) AS nj FROM zc GROUP BY space, j),
cells AS (SELECT space, j, zj, unnest(range(len(x))) AS a, unnest(x) AS xa FROM zc),
sx AS (SELECT space, j, a, sum(zj * xa) AS s FROM cells GROUP BY space, j, a),
mean AS (SELECT sx.space, sx.j, any_value(nj.nj) AS nj, list(sx.s / nj.nj ORDER BY sx.a) AS mu
         FROM sx JOIN nj ON nj.space = sx.space AND nj.j = sx.j WHERE nj.nj > 0 GROUP BY sx.space, sx.j)
SELECT n.space, any_value(n.n)::BIGINT AS n_points, list(nj.nj / n.n ORDER BY nj.j) AS weight_vector,
       list(mean.mu ORDER BY nj.j) AS mean_matrix
FROM n JOIN nj ON nj.space = n.space LEFT JOIN mean ON mean.space = nj.space AND mean.j = nj.j GROUP BY n.space
