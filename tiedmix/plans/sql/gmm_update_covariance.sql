-- Per layout: shared covariance, the plain average over non-empty components of their scatter / N_j.
WITH r AS (SELECT space, data_point AS x, cluster_membership AS z FROM memberships
       WHERE data_point IS NOT NULL AND cluster_membership IS NOT NULL
         AND len(list_filter(data_point, lambda v: v IS NULL)) = 0 AND len(list_filter(cluster_membership, lambda v: v IS NULL)) = 0),
n AS (SELECT space, count(*) AS n FROM r GROUP BY space),
zc AS (SELECT space, x, unnest(range(len(z))) AS j, unnest(z) AS zj FROM r),
nj AS (SELECT space, j, sum(zj) AS nj FROM zc GROUP BY space, j),
cells AS (SELECT space, j, zj, unnest(range(len(x))) AS a, unnest(x) AS xa FROM zc),
sx AS (SELECT space, j, a, sum(zj * xa) AS s FROM cells GROUP BY space, j, a),
mean AS (SELECT sx.space, sx.j, any_value(nj.nj) AS nj, list(sx.s / nj.nj ORDER BY sx.a) AS mu
         FROM sx JOIN nj ON nj.space = sx.space AND nj.j = sx.j WHERE nj.nj > 0 GROUP BY sx.space, sx.j),
dev AS (SELECT zc.space, zc.j, zc.zj, list_transform(range(1, len(zc.x) + 1), lambda a: zc.x[a] - mean.mu[a]) AS d
        FROM zc JOIN mean ON mean.space = zc.space AND mean.j = zc.j),
da AS (SELECT space, j, zj, d, unnest(range(len(d))) AS a FROM dev),
dab AS (SELECT space, j, zj, d, a, unnest(range(len(d))) AS b FROM da),
t AS (SELECT space, j, a, b, sum(zj * d[a + 1] * d[b + 1]) AS t FROM dab GROUP BY space, j, a, b),
cell AS (SELECT t.space, t.a, t.b, avg(t.t / mean.nj) AS v FROM t JOIN mean ON mean.space = t.space AND mean.j = t.j
         GROUP BY t.space, t.a, t.b),
rws AS (SELECT space, a, list(v ORDER BY b) AS row FROM cell GROUP BY space, a)
SELECT space, list(row ORDER BY a) AS covariance_matrix FROM rws GROUP BY space
