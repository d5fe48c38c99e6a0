-- Arriving samples rows, streamed: every usable row unchanged.
SELECT s.* FROM samples s JOIN spaces sp ON sp.space = s.space
WHERE s.points IS NOT NULL AND len(list_filter(s.points, lambda v: v IS NULL)) = 0
  AND len(s.points) = sp.dim AND len(list_filter(s.points, lambda v: isnan(v) OR isinf(v))) = 0
