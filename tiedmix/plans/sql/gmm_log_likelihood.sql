-- Membership-weighted log-likelihood of model probe2-uniform-identity over probe2 membership rows.
WITH m AS (SELECT weight_vector AS w, mean_matrix AS mu, covariance_matrix AS s2,
              covariance_matrix[1][1] * covariance_matrix[2][2] - covariance_matrix[1][2] * covariance_matrix[2][1] AS det
       FROM start_models WHERE model_name = 'probe2-uniform-identity'),
r AS (SELECT data_point AS x, cluster_membership AS z FROM memberships
      WHERE space = 'probe2' AND data_point IS NOT NULL AND cluster_membership IS NOT NULL
        AND len(list_filter(data_point, lambda v: v IS NULL)) = 0 AND len(list_filter(cluster_membership, lambda v: v IS NULL)) = 0),
e AS (SELECT x, unnest(range(1, len(z) + 1)) AS j, unnest(z) AS zj FROM r),
terms AS (SELECT e.zj, ln(m.w[e.j]) AS lw, m.det,
                 (m.s2[2][2] * (x[1] - m.mu[e.j][1]) * (x[1] - m.mu[e.j][1])
                  - (m.s2[1][2] + m.s2[2][1]) * (x[1] - m.mu[e.j][1]) * (x[2] - m.mu[e.j][2])
                  + m.s2[1][1] * (x[2] - m.mu[e.j][2]) * (x[2] - m.mu[e.j][2])) / m.det AS mh
          FROM e, m WHERE e.zj > 0)
SELECT coalesce(sum(zj * (lw - ln(2 * pi()) - 0.5 * ln(det) - 0.5 * mh)), 0.0) AS log_likelihood FROM terms
