"""Rosters linked to season lines, and answers from stored file summaries, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statline.functions.names import player_key
from statline.plans.seasons import HITTING_LINE_KEY, hitting_lines, pitching_lines
from statline.plans.teams import hitting_lines_with_roster, team_seasons
from statline.session import read_table


def _roster(spark, source):
    """Roster lines by player key and season, gathered in plain Python."""
    rows = read_table(spark, source, "rosters").withColumn("key", player_key(F.col("player_name")))
    found = defaultdict(list)
    for r in rows.where("player_name is not null").select("key", "season", "player_no", "team", "birth_date").collect():
        found[r.key, r.season].append(r)
    return found


def _link(found, line):
    rows = found.get((line.player_key, line.season), [])
    if len({r.player_no for r in rows}) != 1:
        return ("ambiguous" if rows else "missing", None, None, None)
    births = [r.birth_date for r in rows if r.birth_date]
    teams = sorted({r.team.strip().upper() for r in rows if r.team is not None})
    return "linked", rows[0].player_no, teams, line.season - min(births).year if births else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_and_teams_match_plain_links(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = _roster(spark, source)
    hitting, pitching = hitting_lines(spark, source).collect(), pitching_lines(spark, source).collect()
    got = hitting_lines_with_roster(spark, source).collect()
    key = lambda r: tuple(r[name] for name in HITTING_LINE_KEY)
    assert len(got) == len(hitting)
    assert {key(r): (r.status, r.player_no, r.teams, r.age) for r in got} == {key(line): _link(found, line) for line in hitting}

    want = defaultdict(lambda: [0] * 10)
    for lines, at, columns in ((hitting, 0, ("runs", "hits", "home_runs")), (pitching, 4, ("wins", "losses", "outs", "runs", "earned_runs"))):
        for line in lines:
            teams = _link(found, line)[2] or []
            total = want[line.season, teams[0] if len(teams) == 1 else None]
            for i, value in enumerate((1, *[line[c] or 0 for c in columns]), at):
                total[i] += value
    totals = {(r.season, r.team): list(r)[2:] for r in team_seasons(spark, source).collect()}
    assert {team: row[:-1] for team, row in totals.items()} == want
    for row in totals.values():
        assert row[-1] == (pytest.approx(27 * row[9] / row[7]) if row[7] else None)
