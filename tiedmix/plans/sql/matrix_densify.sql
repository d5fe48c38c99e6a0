-- Zero-filled dense rows of every good sparse matrix.
WITH c AS (SELECT m.matrix_name, m.row_idx, m.col_idx, m.val, sp.dim FROM matrix_cells m LEFT JOIN spaces sp ON sp.space = m.space),
per_cell AS (SELECT matrix_name, row_idx, col_idx, max(CASE WHEN val IS NULL THEN 1 ELSE 0 END) AS has_null,
                    count(DISTINCT val) AS n_vals, any_value(val) FILTER (WHERE val IS NOT NULL) AS val, max(dim) AS dim
             FROM c GROUP BY matrix_name, row_idx, col_idx),
status AS (SELECT matrix_name, max(dim) AS dim,
                  CASE WHEN max(has_null) = 1 THEN 'null_value'
                       WHEN max(CASE WHEN dim IS NULL OR row_idx < 0 OR col_idx < 0 OR row_idx >= dim OR col_idx >= dim THEN 1 ELSE 0 END) = 1
                       THEN 'index_out_of_range'
                       WHEN max(CASE WHEN n_vals > 1 THEN 1 ELSE 0 END) = 1 THEN 'conflicting_cells' END AS reason
           FROM per_cell GROUP BY matrix_name),
good AS (SELECT matrix_name, dim FROM status WHERE reason IS NULL),
grid AS (SELECT matrix_name, dim, unnest(range(dim)) AS row_idx FROM good),
rowmap AS (SELECT p.matrix_name, p.row_idx, map(list(p.col_idx), list(p.val)) AS m
           FROM per_cell p JOIN good USING (matrix_name) GROUP BY p.matrix_name, p.row_idx),
dense AS (SELECT g.matrix_name, g.row_idx, [coalesce(r.m[cc::INTEGER], 0.0) FOR cc IN range(g.dim)] AS val
          FROM grid g LEFT JOIN rowmap r ON r.matrix_name = g.matrix_name AND r.row_idx = g.row_idx)
SELECT matrix_name, row_idx::INTEGER AS row_idx, val FROM dense
