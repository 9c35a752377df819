-- Lines the database table holds two or more times, with their ids ascending.
SELECT player_name, position, games, ab, runs, hits, double_baseman, third_baseman, home_run, rbi, walks, strikeouts, stolen_base, caught_stealing, obp, sp, ops, COUNT(*) AS copies, list(id ORDER BY id) AS ids
FROM hitting_db_rows
GROUP BY player_name, position, games, ab, runs, hits, double_baseman, third_baseman, home_run, rbi, walks, strikeouts, stolen_base, caught_stealing, obp, sp, ops
HAVING COUNT(*) >= 2
