-- Most probable component of every probe2 row (ties lowest) and its membership.
WITH m AS (SELECT weight_vector AS w, mean_matrix AS mu, covariance_matrix AS s2,
              covariance_matrix[1][1] * covariance_matrix[2][2] - covariance_matrix[1][2] * covariance_matrix[2][1] AS det
       FROM start_models WHERE model_name = 'probe2-uniform-identity'),
sc AS (SELECT s.pid, s.source, (s.space = 'probe2' AND s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
    AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0) AS ok, m.w, m.det, list_transform(range(1, len(m.w) + 1), lambda j: (m.s2[2][2] * (s.points[1] - m.mu[j][1]) * (s.points[1] - m.mu[j][1])
            - (m.s2[1][2] + m.s2[2][1]) * (s.points[1] - m.mu[j][1]) * (s.points[2] - m.mu[j][2])
            + m.s2[1][1] * (s.points[2] - m.mu[j][2]) * (s.points[2] - m.mu[j][2])) / m.det) AS mh
       FROM samples s JOIN spaces sp ON sp.space = s.space, m WHERE s.space = 'probe2'),
lg AS (SELECT *, list_transform(range(1, len(w) + 1), lambda j: ln(w[j]) - 0.5 * mh[j]) AS a FROM sc),
zz AS (SELECT *, list_transform(a, lambda v: exp(v - list_max(a)) / list_sum(list_transform(a, lambda u: exp(u - list_max(a))))) AS z,
              list_max(a) + ln(list_sum(list_transform(a, lambda u: exp(u - list_max(a))))) - ln(2 * pi()) - 0.5 * ln(det) AS logd
       FROM lg)
SELECT pid, CASE WHEN ok THEN (list_position(z, list_max(z)) - 1)::INTEGER END AS cluster_id,
       CASE WHEN ok THEN list_max(z) END AS membership FROM zz
