"""Player numbers beside season lines."""

from __future__ import annotations

from statline.plans import registry

SCHEMA = "player_key string, season int, position string, ab int, arrived int, hits int"
ROWS = [("a", 2001, "C", 9, 1, 3), ("a", 2001, "C", 9, 2, None), ("a", 2001, None, None, 1, 5), ("a", 2002, "C", 9, 1, 4), ("b", 2001, "C", 9, 1, 7)]


def _lines(spark):
    players = spark.createDataFrame([("a", 11, 1), ("b", 12, 1), ("c", 13, 1)], registry.REGISTRY_SCHEMA)
    return registry.numbered_lines(spark.createDataFrame(ROWS, SCHEMA), players, ("player_key", "season", "position", "ab"), ("arrived", "hits"))


def test_latest_lines_get_the_numbers_of_their_players(spark, monkeypatch):
    want = [(*row, 11 if row[0] == "a" else 12) for row in ROWS[1:]]
    for size in (registry.SEASON_GROUPS, 1):
        monkeypatch.setattr(registry, "SEASON_GROUPS", size)
        assert sorted(map(tuple, _lines(spark).collect()), key=repr) == sorted(want, key=repr)


def test_numbered_lines_are_shuffled_once(spark):
    plan = _lines(spark)._jdf.queryExecution().executedPlan().toString()
    latest = plan[: plan.index("Union")]
    assert latest.count("Exchange") == 1 and "Join" not in latest
