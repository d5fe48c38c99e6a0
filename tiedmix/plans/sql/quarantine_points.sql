-- Status of every samples row: the first reason it cannot be used, else 'ok'.
SELECT s.pid, s.space, s.loaded_at,
       CASE WHEN s.points IS NULL THEN 'null_points'
            WHEN len(list_filter(s.points, lambda v: v IS NULL)) > 0 THEN 'null_element'
            WHEN sp.dim IS NULL OR len(s.points) <> sp.dim THEN 'wrong_length'
            WHEN len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'not_finite'
            ELSE 'ok' END AS status
FROM samples s LEFT JOIN spaces sp ON sp.space = s.space
