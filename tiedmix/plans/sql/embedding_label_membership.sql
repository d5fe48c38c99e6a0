-- Membership per embedding label held by each component of a fixed 2-D model on the first two dimensions.
WITH m AS (SELECT [0.5, 0.3, 0.2]::DOUBLE[] AS w, [[-0.1, 0.0], [0.1, 0.1], [0.0, -0.1]]::DOUBLE[][] AS mu,
                  [[0.02, 0.005], [0.005, 0.01]]::DOUBLE[][] AS s2, 0.02 * 0.01 - 0.005 * 0.005 AS det),
p AS (SELECT label, [embedding[1]::DOUBLE, embedding[2]::DOUBLE] AS x FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) >= 2 AND embedding[1] IS NOT NULL AND embedding[2] IS NOT NULL
        AND NOT isnan(embedding[1]) AND NOT isnan(embedding[2]) AND NOT isinf(embedding[1]) AND NOT isinf(embedding[2])),
a AS (SELECT label, list_transform(range(1, 4), lambda j: ln(m.w[j]) - 0.5 * (m.s2[2][2] * (x[1] - m.mu[j][1]) * (x[1] - m.mu[j][1])
             - (m.s2[1][2] + m.s2[2][1]) * (x[1] - m.mu[j][1]) * (x[2] - m.mu[j][2]) + m.s2[1][1] * (x[2] - m.mu[j][2]) * (x[2] - m.mu[j][2])) / m.det) AS a
      FROM p, m),
z AS (SELECT label, list_transform(a, lambda v: exp(v - list_max(a)) / list_sum(list_transform(a, lambda u: exp(u - list_max(a))))) AS z FROM a),
e AS (SELECT label, unnest(list_transform(z, lambda v, j: {'j': j - 1, 'v': v})) AS e FROM z)
SELECT label, e.j::INTEGER AS component, count(*)::BIGINT AS n_points, sum(e.v) AS membership_sum FROM e GROUP BY label, e.j
