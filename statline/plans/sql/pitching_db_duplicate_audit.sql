-- Pitching lines the database table holds two or more times, with their range of ids.
SELECT player_name, win, loss, earned_run_average, games_played, games_started, complete_game, shutout, save, save_opportunity, innings_pitched, hit, run, earned_run, home_run, hit_batsmen, base_on_balls, strikeouts, whip, avg, COUNT(*) AS copies, MIN(id) AS least_id, MAX(id) AS greatest_id
FROM pitching_db_rows
GROUP BY player_name, win, loss, earned_run_average, games_played, games_started, complete_game, shutout, save, save_opportunity, innings_pitched, hit, run, earned_run, home_run, hit_batsmen, base_on_balls, strikeouts, whip, avg
HAVING COUNT(*) >= 2
