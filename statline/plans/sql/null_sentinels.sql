-- Raw pitching rows with the exact token -- in save_opportunity made NULL.
SELECT player_name, win, loss, earned_run_average, games_played, games_started, complete_game, shutout, save, CASE WHEN save_opportunity = '--' THEN NULL ELSE save_opportunity END AS save_opportunity, innings_pitched, hit, run, earned_run, home_run, hit_batsmen, base_on_balls, strikeouts, whip, avg, year, source_file, ingested_at
FROM pitching_raw
