-- Per layout: rows by status, vector length and distinct ids.
WITH st AS (
  SELECT s.pid, s.space,
         CASE WHEN s.points IS NULL THEN 'null_points'
              WHEN len(list_filter(s.points, lambda v: v IS NULL)) > 0 THEN 'null_element'
              WHEN len(s.points) <> sp.dim THEN 'wrong_length'
              WHEN len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'not_finite'
              ELSE 'ok' END AS status
  FROM samples s JOIN spaces sp ON sp.space = s.space)
SELECT sp.space, sp.dim::INTEGER AS dim,
       count(st.space)::BIGINT AS n_rows,
       count(*) FILTER (WHERE st.status = 'ok')::BIGINT AS n_usable,
       count(*) FILTER (WHERE st.status = 'null_points')::BIGINT AS n_null_points,
       count(*) FILTER (WHERE st.status = 'null_element')::BIGINT AS n_null_element,
       count(*) FILTER (WHERE st.status = 'wrong_length')::BIGINT AS n_wrong_length,
       count(*) FILTER (WHERE st.status = 'not_finite')::BIGINT AS n_not_finite,
       count(DISTINCT st.pid)::BIGINT AS n_pids
FROM spaces sp LEFT JOIN st ON st.space = sp.space
GROUP BY sp.space, sp.dim
