-- Saved models flattened to one row per parameter entry (0-based positions).
WITH w AS (SELECT model_name, created_at, unnest(list_transform(weight_vector, lambda v, i: {'i': i - 1, 'v': v})) AS e FROM start_models),
mm AS (SELECT model_name, created_at,
              unnest(flatten(list_transform(mean_matrix, lambda r, i: list_transform(r, lambda v, j: {'i': i - 1, 'j': j - 1, 'v': v})))) AS e
       FROM start_models),
cc AS (SELECT model_name, created_at,
              unnest(flatten(list_transform(covariance_matrix, lambda r, i: list_transform(r, lambda v, j: {'i': i - 1, 'j': j - 1, 'v': v})))) AS e
       FROM start_models)
SELECT model_name, created_at, 'weight' AS parameter, e.i::INTEGER AS i, NULL::INTEGER AS j, e.v AS value FROM w
UNION ALL SELECT model_name, created_at, 'mean', e.i::INTEGER, e.j::INTEGER, e.v FROM mm
UNION ALL SELECT model_name, created_at, 'covariance', e.i::INTEGER, e.j::INTEGER, e.v FROM cc
