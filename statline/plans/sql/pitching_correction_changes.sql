-- Changed columns between the earliest and latest delivery of each pitching line.
WITH pit_kept AS (
  SELECT * FROM pitching_raw
  WHERE player_name IS NOT NULL
  AND win IS NOT NULL
  AND loss IS NOT NULL
  AND earned_run_average IS NOT NULL
  AND games_played IS NOT NULL
  AND games_started IS NOT NULL
  AND complete_game IS NOT NULL
  AND shutout IS NOT NULL
  AND save IS NOT NULL
  AND save_opportunity IS NOT NULL
  AND innings_pitched IS NOT NULL
  AND hit IS NOT NULL
  AND run IS NOT NULL
  AND earned_run IS NOT NULL
  AND home_run IS NOT NULL
  AND hit_batsmen IS NOT NULL
  AND base_on_balls IS NOT NULL
  AND strikeouts IS NOT NULL
  AND whip IS NOT NULL
  AND avg IS NOT NULL
  AND year IS NOT NULL
  AND source_file IS NOT NULL
  AND ingested_at IS NOT NULL
  AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan'
  AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan'
), pit_typed AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(win, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Win",
    CASE WHEN regexp_full_match(regexp_replace(loss, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Loss",
    CASE WHEN regexp_full_match(regexp_replace(shutout, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Shutout",
    CASE WHEN regexp_full_match(regexp_replace(save, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Save",
    CASE WHEN regexp_full_match(regexp_replace(hit, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Hit",
    CASE WHEN regexp_full_match(regexp_replace(run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Run",
    CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Strikeouts",
    CASE WHEN regexp_full_match(regexp_replace(whip, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(whip, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "WHIP",
    CASE WHEN regexp_full_match(regexp_replace(avg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(avg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "AVG",
    year AS "Year",
    source_file AS "source_file",
    ingested_at AS "ingested_at",
    player_name AS "Player_name",
    CASE WHEN regexp_full_match(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Earned_run_Average",
    CASE WHEN regexp_full_match(regexp_replace(games_played, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Games_played",
    CASE WHEN regexp_full_match(regexp_replace(games_started, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Games_started",
    CASE WHEN regexp_full_match(regexp_replace(complete_game, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Complete_Game",
    CASE WHEN regexp_full_match(regexp_replace(CASE WHEN save_opportunity IN ('--') THEN NULL ELSE save_opportunity END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(CASE WHEN save_opportunity IN ('--') THEN NULL ELSE save_opportunity END, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(CASE WHEN save_opportunity IN ('--') THEN NULL ELSE save_opportunity END, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Save_Opportunity",
    CASE WHEN regexp_full_match(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Innings_Pitched",
    CASE WHEN regexp_full_match(regexp_replace(earned_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Earned_run",
    CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Home_run",
    CASE WHEN regexp_full_match(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Hit_Batsmen",
    CASE WHEN regexp_full_match(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS "Base_on_balls",
    innings_pitched AS raw_innings
  FROM pit_kept
), pit_keyed AS (
  SELECT
    lower(trim(regexp_replace(nfc_normalize("Player_name"), '\s+', ' ', 'g'))) AS player_key,
    TRY_CAST(trim("Year") AS INTEGER) AS season,
    "Games_played" AS games, "Games_started" AS games_started, "Win" AS wins, "Loss" AS losses,
    "Complete_Game" AS complete_games, "Shutout" AS shutouts, "Save" AS saves,
    "Save_Opportunity" AS save_opportunities,
    CASE WHEN regexp_full_match(regexp_replace(raw_innings, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[012])?') THEN CAST(3 * CAST(split_part(regexp_replace(raw_innings, '^\s+|\s+$', '', 'g'), '.', 1) AS BIGINT) + COALESCE(TRY_CAST(NULLIF(split_part(regexp_replace(raw_innings, '^\s+|\s+$', '', 'g'), '.', 2), '') AS BIGINT), 0) AS INTEGER) END AS outs,
    "Hit" AS hits, "Run" AS runs, "Earned_run" AS earned_runs, "Home_run" AS home_runs,
    "Hit_Batsmen" AS hit_batsmen, "Base_on_balls" AS walks, "Strikeouts" AS strikeouts,
    "Earned_run_Average" AS era, "WHIP" AS whip, "AVG" AS avg, source_file, ingested_at
  FROM pit_typed
), r AS (
  SELECT * FROM pit_keyed WHERE season IS NOT NULL
), changed AS (
  SELECT player_key, season, games, outs FROM r GROUP BY player_key, season, games, outs HAVING COUNT(DISTINCT struct_pack(games_started, wins, losses, complete_games, shutouts, saves, save_opportunities, hits, runs, earned_runs, home_runs, hit_batsmen, walks, strikeouts, era, whip, avg)) >= 2
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY player_key, season, games, outs ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST, games_started ASC NULLS FIRST, wins ASC NULLS FIRST, losses ASC NULLS FIRST, complete_games ASC NULLS FIRST, shutouts ASC NULLS FIRST, saves ASC NULLS FIRST, save_opportunities ASC NULLS FIRST, hits ASC NULLS FIRST, runs ASC NULLS FIRST, earned_runs ASC NULLS FIRST, home_runs ASC NULLS FIRST, hit_batsmen ASC NULLS FIRST, walks ASC NULLS FIRST, strikeouts ASC NULLS FIRST, era ASC NULLS FIRST, whip ASC NULLS FIRST, avg ASC NULLS FIRST) AS first_pos,
         row_number() OVER (PARTITION BY player_key, season, games, outs ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, games_started DESC NULLS LAST, wins DESC NULLS LAST, losses DESC NULLS LAST, complete_games DESC NULLS LAST, shutouts DESC NULLS LAST, saves DESC NULLS LAST, save_opportunities DESC NULLS LAST, hits DESC NULLS LAST, runs DESC NULLS LAST, earned_runs DESC NULLS LAST, home_runs DESC NULLS LAST, hit_batsmen DESC NULLS LAST, walks DESC NULLS LAST, strikeouts DESC NULLS LAST, era DESC NULLS LAST, whip DESC NULLS LAST, avg DESC NULLS LAST) AS last_pos
  FROM r SEMI JOIN changed c ON r.player_key IS NOT DISTINCT FROM c.player_key AND r.season IS NOT DISTINCT FROM c.season AND r.games IS NOT DISTINCT FROM c.games AND r.outs IS NOT DISTINCT FROM c.outs
), firsts AS (SELECT * FROM ranked WHERE first_pos = 1), lasts AS (SELECT * FROM ranked WHERE last_pos = 1)
  SELECT f.player_key, f.season, f.games, f.outs, 'games_started' AS "column", CAST(f.games_started AS VARCHAR) AS old_value, CAST(l.games_started AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.games_started IS DISTINCT FROM l.games_started
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'wins' AS "column", CAST(f.wins AS VARCHAR) AS old_value, CAST(l.wins AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.wins IS DISTINCT FROM l.wins
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'losses' AS "column", CAST(f.losses AS VARCHAR) AS old_value, CAST(l.losses AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.losses IS DISTINCT FROM l.losses
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'complete_games' AS "column", CAST(f.complete_games AS VARCHAR) AS old_value, CAST(l.complete_games AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.complete_games IS DISTINCT FROM l.complete_games
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'shutouts' AS "column", CAST(f.shutouts AS VARCHAR) AS old_value, CAST(l.shutouts AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.shutouts IS DISTINCT FROM l.shutouts
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'saves' AS "column", CAST(f.saves AS VARCHAR) AS old_value, CAST(l.saves AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.saves IS DISTINCT FROM l.saves
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'save_opportunities' AS "column", CAST(f.save_opportunities AS VARCHAR) AS old_value, CAST(l.save_opportunities AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.save_opportunities IS DISTINCT FROM l.save_opportunities
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'hits' AS "column", CAST(f.hits AS VARCHAR) AS old_value, CAST(l.hits AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.hits IS DISTINCT FROM l.hits
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'runs' AS "column", CAST(f.runs AS VARCHAR) AS old_value, CAST(l.runs AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.runs IS DISTINCT FROM l.runs
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'earned_runs' AS "column", CAST(f.earned_runs AS VARCHAR) AS old_value, CAST(l.earned_runs AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.earned_runs IS DISTINCT FROM l.earned_runs
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'home_runs' AS "column", CAST(f.home_runs AS VARCHAR) AS old_value, CAST(l.home_runs AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.home_runs IS DISTINCT FROM l.home_runs
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'hit_batsmen' AS "column", CAST(f.hit_batsmen AS VARCHAR) AS old_value, CAST(l.hit_batsmen AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.hit_batsmen IS DISTINCT FROM l.hit_batsmen
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'walks' AS "column", CAST(f.walks AS VARCHAR) AS old_value, CAST(l.walks AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.walks IS DISTINCT FROM l.walks
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'strikeouts' AS "column", CAST(f.strikeouts AS VARCHAR) AS old_value, CAST(l.strikeouts AS VARCHAR) AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.strikeouts IS DISTINCT FROM l.strikeouts
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'era' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.era AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.era AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.era IS DISTINCT FROM l.era
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'whip' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.whip AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.whip AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.whip IS DISTINCT FROM l.whip
  UNION ALL
  SELECT f.player_key, f.season, f.games, f.outs, 'avg' AS "column", regexp_replace(regexp_replace(CAST(CAST(f.avg AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS old_value, regexp_replace(regexp_replace(CAST(CAST(l.avg AS DECIMAL(38,15)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS new_value, f.ingested_at AS first_at, l.ingested_at AS last_at
  FROM firsts f JOIN lasts l ON f.player_key IS NOT DISTINCT FROM l.player_key AND f.season IS NOT DISTINCT FROM l.season AND f.games IS NOT DISTINCT FROM l.games AND f.outs IS NOT DISTINCT FROM l.outs
  WHERE f.avg IS DISTINCT FROM l.avg
