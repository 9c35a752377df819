-- Rows of each season that arrived after 1 January (UTC) of the next year.
WITH r AS (
  SELECT 'hitting' AS feed, TRY_CAST(trim(year) AS INTEGER) AS season, source_file, ingested_at FROM batting_raw
  UNION ALL
  SELECT 'pitching', TRY_CAST(trim(year) AS INTEGER), source_file, ingested_at FROM pitching_raw
), c AS (
  SELECT *, make_timestamptz(season + 1, 1, 1, 0, 0, 0.0, 'UTC') AS cutoff FROM r WHERE season IS NOT NULL
)
SELECT feed, season, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ingested_at >= cutoff) AS late_rows,
       COUNT(DISTINCT source_file) FILTER (WHERE ingested_at >= cutoff) AS late_files,
       CAST(floor(MAX(epoch(ingested_at) - epoch(cutoff)) FILTER (WHERE ingested_at >= cutoff) / 86400) AS INTEGER) AS max_delay_days
FROM c GROUP BY feed, season
