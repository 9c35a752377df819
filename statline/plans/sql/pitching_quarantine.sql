-- Raw pitching rows the cleaning drops or damages, with the first reason and the bad columns.
WITH f AS (
  SELECT *, (player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan') AS ok_complete, (FALSE) AS is_excluded, list_filter([CASE WHEN (win IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(win, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'win' END, CASE WHEN (loss IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(loss, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'loss' END, CASE WHEN (earned_run_average IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'earned_run_average' END, CASE WHEN (games_played IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_played, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'games_played' END, CASE WHEN (games_started IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_started, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'games_started' END, CASE WHEN (complete_game IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(complete_game, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'complete_game' END, CASE WHEN (shutout IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(shutout, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'shutout' END, CASE WHEN (save IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'save' END, CASE WHEN ((save_opportunity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) AND save_opportunity NOT IN ('--')) THEN 'save_opportunity' END, CASE WHEN (innings_pitched IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'innings_pitched' END, CASE WHEN (hit IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'hit' END, CASE WHEN (run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'run' END, CASE WHEN (earned_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'earned_run' END, CASE WHEN (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'home_run' END, CASE WHEN (hit_batsmen IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'hit_batsmen' END, CASE WHEN (base_on_balls IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'base_on_balls' END, CASE WHEN (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'strikeouts' END, CASE WHEN (whip IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(whip, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(whip, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'whip' END, CASE WHEN (avg IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(avg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(avg, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) THEN 'avg' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM pitching_raw
)
SELECT CASE WHEN NOT ok_complete THEN 'incomplete' WHEN is_excluded THEN 'excluded_name' ELSE 'bad_value' END AS reason,
       bad_columns, player_name, win, loss, earned_run_average, games_played, games_started, complete_game, shutout, save, save_opportunity, innings_pitched, hit, run, earned_run, home_run, hit_batsmen, base_on_balls, strikeouts, whip, avg, year, source_file, ingested_at
FROM f
WHERE NOT ok_complete OR is_excluded OR len(bad_columns) > 0
