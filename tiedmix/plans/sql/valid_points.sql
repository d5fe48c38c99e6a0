-- samples rows whose vector is present and holds no NULL element, unchanged.
SELECT * FROM samples
WHERE points IS NOT NULL AND len(list_filter(points, lambda v: v IS NULL)) = 0
