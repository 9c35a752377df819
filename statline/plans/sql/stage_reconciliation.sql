-- Rows through each cleaning stage of both feeds.
SELECT 'hitting' AS feed, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AS complete_rows,
       COUNT(*) FILTER (WHERE (player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AND player_name NOT IN ('? Mercado')) AS kept_rows,
       COUNT(*) FILTER (WHERE ((player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AND player_name NOT IN ('? Mercado')) AND caught_stealing = '--') AS sentinel_nulls,
       COUNT(*) FILTER (WHERE ((player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AND player_name NOT IN ('? Mercado')) AND ((games IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (at_bat IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(at_bat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(at_bat, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (runs IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(runs, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(runs, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (hits IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hits, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hits, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (double_2b IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(double_2b, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(double_2b, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (third_baseman IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(third_baseman, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (run_batted_in IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run_batted_in, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (a_walk IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(a_walk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(a_walk, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (stolen_base IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(stolen_base, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (caught_stealing IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(caught_stealing, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL AND caught_stealing NOT IN ('--')) OR (on_base_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (slugging_percentage IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (on_base_plus_slugging IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL))) AS bad_value_rows,
       COUNT(DISTINCT player_name) FILTER (WHERE (player_name IS NOT NULL AND position IS NOT NULL AND games IS NOT NULL AND at_bat IS NOT NULL AND runs IS NOT NULL AND hits IS NOT NULL AND double_2b IS NOT NULL AND third_baseman IS NOT NULL AND home_run IS NOT NULL AND run_batted_in IS NOT NULL AND a_walk IS NOT NULL AND strikeouts IS NOT NULL AND stolen_base IS NOT NULL AND caught_stealing IS NOT NULL AND on_base_percentage IS NOT NULL AND slugging_percentage IS NOT NULL AND on_base_plus_slugging IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(on_base_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(slugging_percentage, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(on_base_plus_slugging, '^\s+|\s+$', '', 'g')) <> 'nan') AND player_name NOT IN ('? Mercado')) AS distinct_names
FROM batting_raw
UNION ALL
SELECT 'pitching' AS feed, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan') AS complete_rows,
       COUNT(*) FILTER (WHERE (player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan')) AS kept_rows,
       COUNT(*) FILTER (WHERE ((player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan')) AND save_opportunity = '--') AS sentinel_nulls,
       COUNT(*) FILTER (WHERE ((player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan')) AND ((win IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(win, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(win, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (loss IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(loss, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(loss, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (earned_run_average IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (games_played IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_played, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_played, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (games_started IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(games_started, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(games_started, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (complete_game IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(complete_game, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(complete_game, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (shutout IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(shutout, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(shutout, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (save IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (save_opportunity IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(save_opportunity, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL AND save_opportunity NOT IN ('--')) OR (innings_pitched IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (hit IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (earned_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(earned_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(earned_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (home_run IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(home_run, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(home_run, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (hit_batsmen IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(hit_batsmen, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (base_on_balls IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(base_on_balls, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (strikeouts IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CAST(regexp_replace(strikeouts, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) OR (whip IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(whip, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(whip, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) OR (avg IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(avg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(avg, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL))) AS bad_value_rows,
       COUNT(DISTINCT player_name) FILTER (WHERE (player_name IS NOT NULL AND win IS NOT NULL AND loss IS NOT NULL AND earned_run_average IS NOT NULL AND games_played IS NOT NULL AND games_started IS NOT NULL AND complete_game IS NOT NULL AND shutout IS NOT NULL AND save IS NOT NULL AND save_opportunity IS NOT NULL AND innings_pitched IS NOT NULL AND hit IS NOT NULL AND run IS NOT NULL AND earned_run IS NOT NULL AND home_run IS NOT NULL AND hit_batsmen IS NOT NULL AND base_on_balls IS NOT NULL AND strikeouts IS NOT NULL AND whip IS NOT NULL AND avg IS NOT NULL AND year IS NOT NULL AND source_file IS NOT NULL AND ingested_at IS NOT NULL AND lower(regexp_replace(earned_run_average, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(innings_pitched, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(whip, '^\s+|\s+$', '', 'g')) <> 'nan' AND lower(regexp_replace(avg, '^\s+|\s+$', '', 'g')) <> 'nan')) AS distinct_names
FROM pitching_raw
