-- Player keys delivered under two or more exact spellings.
WITH names AS (
  SELECT player_name AS spelling FROM batting_raw WHERE player_name IS NOT NULL
  UNION ALL
  SELECT player_name FROM pitching_raw WHERE player_name IS NOT NULL
), per AS (
  SELECT spelling, lower(trim(regexp_replace(nfc_normalize(spelling), '\s+', ' ', 'g'))) AS player_key, COUNT(*) AS n
  FROM names GROUP BY spelling
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_key ORDER BY n DESC, spelling) AS pos FROM per
)
SELECT player_key, CAST(COUNT(*) AS INTEGER) AS variants, SUM(n) AS rows,
       MAX(spelling) FILTER (WHERE pos = 1) AS display_name, list(spelling ORDER BY spelling) AS spellings
FROM ranked GROUP BY player_key HAVING COUNT(*) >= 2
