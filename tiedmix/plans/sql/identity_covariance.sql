-- Per layout, the dim x dim identity matrix.
SELECT space, [[CASE WHEN i = j THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END FOR j IN range(dim)] FOR i IN range(dim)] AS covariance_matrix
FROM spaces
