-- Spellings of each player key, split by feed.
WITH names AS (
  SELECT player_name AS spelling, ingested_at AS hit_at, NULL AS pit_at FROM batting_raw WHERE player_name IS NOT NULL
  UNION ALL
  SELECT player_name, NULL, ingested_at FROM pitching_raw WHERE player_name IS NOT NULL
), per AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(spelling), '\s+', ' ', 'g'))) AS player_key, spelling,
         count(hit_at) AS hitting_rows, count(pit_at) AS pitching_rows,
         min(hit_at) AS hitting_first_at, min(pit_at) AS pitching_first_at
  FROM names GROUP BY spelling
)
SELECT *, CASE WHEN hitting_first_at = pitching_first_at THEN 'both'
               WHEN pitching_first_at IS NULL OR hitting_first_at < pitching_first_at THEN 'hitting'
               ELSE 'pitching' END AS introduced_by
FROM per QUALIFY count(*) OVER (PARTITION BY player_key) >= 2
