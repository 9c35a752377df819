-- Changed columns between the earliest and latest delivery of each hitting line.
WITH hit_kept AS (
  SELECT * FROM batting_raw
  WHERE player_name IS NOT NULL
  AND position IS NOT NULL
  AND games IS NOT NULL
  AND at_bat IS NOT NULL
  AND runs IS NOT NULL
  AND hits IS NOT NULL
  AND double_2b IS NOT NULL
  AND third_baseman IS NOT NULL
  AND home_run IS NOT NULL
  AND run_batted_in IS NOT NULL
  AND a_walk IS NOT NULL
  AND strikeouts IS NOT NULL
  AND stolen_base IS NOT NULL
  AND caught_stealing IS NOT NULL
  AND on_base_percentage IS NOT NULL
  AND slugging_percentage IS NOT NULL
  AND on_base_plus_slugging IS NOT NULL
  AND year IS NOT NULL
  AND source_file IS NOT NULL
  AND ingested_at IS NOT NULL
  AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND player_name NOT IN ('? Mercado')
), hit_typed AS (
  SELECT
    position AS "Position",
    CASE WHEN regexp_full_match(regexp_replace(games, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Games",
    CASE WHEN regexp_full_match(regexp_replace(runs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Runs",
    CASE WHEN regexp_full_match(regexp_replace(hits, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Hits",
    CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Strikeouts",
    year AS "Year",
    source_file AS "source_file",
    ingested_at AS "ingested_at",
    player_name AS "Player_name",
    CASE WHEN regexp_full_match(regexp_replace(at_bat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "AB",
    CASE WHEN regexp_full_match(regexp_replace(double_2b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Double_baseman",
    CASE WHEN regexp_full_match(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Third_baseman",
    CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Home_run",
    CASE WHEN regexp_full_match(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "RBI",
    CASE WHEN regexp_full_match(regexp_replace(a_walk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Walks",
    CASE WHEN regexp_full_match(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Stolen_base",
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(CASE WHEN caught_stealing IN ('--') THEN NULL ELSE caught_stealing END, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Caught_stealing",
    CASE WHEN regexp_full_match(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "OBP",
    CASE WHEN regexp_full_match(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "SP",
    CASE WHEN regexp_full_match(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "OPS"
  FROM hit_kept
), hit_keyed AS (
  SELECT
    lower(trim(regexp_replace(nfc_normalize("Player_name"), '\s+', ' ', 'g'))) AS player_key,
    TRY_CAST(trim("Year") AS INTEGER) AS season,
    upper(trim("Position")) AS position,
    "Games" AS games, "AB" AS ab, "Runs" AS runs, "Hits" AS hits,
    "Double_baseman" AS doubles, "Third_baseman" AS triples, "Home_run" AS home_runs,
    "RBI" AS rbi, "Walks" AS walks, "Strikeouts" AS strikeouts, "Stolen_base" AS stolen_bases,
    "Caught_stealing" AS caught_stealing, "OBP" AS obp, "SP" AS slg, "OPS" AS ops,
    source_file, ingested_at
  FROM hit_typed
), r AS (
  SELECT * FROM hit_keyed WHERE season IS NOT NULL
), changed AS (
  SELECT player_key, season, position, games, ab FROM r GROUP BY player_key, season, position, games, ab HAVING COUNT(DISTINCT struct_pack(runs, hits, doubles, triples, home_runs, rbi, walks, strikeouts, stolen_bases, caught_stealing, obp, slg, ops)) >= 2
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY player_key, season, position, games, ab ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST, runs ASC NULLS FIRST, hits ASC NULLS FIRST, doubles ASC NULLS FIRST, triples ASC NULLS FIRST, home_runs ASC NULLS FIRST, rbi ASC NULLS FIRST, walks ASC NULLS FIRST, strikeouts ASC NULLS FIRST, stolen_bases ASC NULLS FIRST, caught_stealing ASC NULLS FIRST, obp ASC NULLS FIRST, slg ASC NULLS FIRST, ops ASC NULLS FIRST) AS first_pos,
         row_number() OVER (PARTITION BY player_key, season, position, games, ab ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, runs DESC NULLS LAST, hits DESC NULLS LAST, doubles DESC NULLS LAST, triples DESC NULLS LAST, home_runs DESC NULLS LAST, rbi DESC NULLS LAST, walks DESC NULLS LAST, strikeouts DESC NULLS LAST, stolen_bases DESC NULLS LAST, caught_stealing DESC NULLS LAST, obp DESC NULLS LAST, slg DESC NULLS LAST, ops DESC NULLS LAST) AS last_pos
  FROM r SEMI JOIN changed c ON r.player_key IS NOT DISTINCT FROM c.player_key AND r.season IS NOT DISTINCT FROM c.season AND r.position IS NOT DISTINCT FROM c.position AND r.games IS NOT DISTINCT FROM c.games AND r.ab IS NOT DISTINCT FROM c.ab
), firsts AS (SELECT * FROM ranked WHERE first_pos = 1), lasts AS (SELECT * FROM ranked WHERE last_pos = 1)
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'runs' AS "column", CAST(f.runs AS VARCHAR) AS old_value, CAST(l.runs AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.runs IS DISTINCT FROM l.runs
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'hits' AS "column", CAST(f.hits AS VARCHAR) AS old_value, CAST(l.hits AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.hits IS DISTINCT FROM l.hits
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'doubles' AS "column", CAST(f.doubles AS VARCHAR) AS old_value, CAST(l.doubles AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.doubles IS DISTINCT FROM l.doubles
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'triples' AS "column", CAST(f.triples AS VARCHAR) AS old_value, CAST(l.triples AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.triples IS DISTINCT FROM l.triples
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'home_runs' AS "column", CAST(f.home_runs AS VARCHAR) AS old_value, CAST(l.home_runs AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.home_runs IS DISTINCT FROM l.home_runs
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'rbi' AS "column", CAST(f.rbi AS VARCHAR) AS old_value, CAST(l.rbi AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.rbi IS DISTINCT FROM l.rbi
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'walks' AS "column", CAST(f.walks AS VARCHAR) AS old_value, CAST(l.walks AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.walks IS DISTINCT FROM l.walks
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'strikeouts' AS "column", CAST(f.strikeouts AS VARCHAR) AS old_value, CAST(l.strikeouts AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.strikeouts IS DISTINCT FROM l.strikeouts
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'stolen_bases' AS "column", CAST(f.stolen_bases AS VARCHAR) AS old_value, CAST(l.stolen_bases AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.stolen_bases IS DISTINCT FROM l.stolen_bases
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'caught_stealing' AS "column", CAST(f.caught_stealing AS VARCHAR) AS old_value, CAST(l.caught_stealing AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.caught_stealing IS DISTINCT FROM l.caught_stealing
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'obp' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.obp AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.obp AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.obp IS DISTINCT FROM l.obp
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'slg' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.slg AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.slg AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.slg IS DISTINCT FROM l.slg
  UNION ALL
  SELECT f.player_key, f.season, f.position, f.games, f.ab, 'ops' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.ops AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.ops AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.position IS NOT DISTINCT FROM l.position AND f.games IS NOT DISTINCT FROM l.games AND f.ab IS NOT DISTINCT FROM l.ab
  WHERE f.ops IS DISTINCT FROM l.ops
