-- The stored model probe2-skewed-diag, exactly as saved.
SELECT weight_vector, mean_matrix, covariance_matrix FROM start_models WHERE model_name = 'probe2-skewed-diag'
