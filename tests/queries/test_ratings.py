"""Test that daily Elo ratings are computed without broadcasts, so the data stays on the executors."""

from deckmeet.analytics.players import compute_daily_elo_ratings
from tests.builders import make_archive_df, match
from tests.support import collect_sorted_rows


def test_daily_elo_does_not_broadcast_ratings_or_games(
    spark, written, capsys, monkeypatch
):
    monkeypatch.setattr("deckmeet.analytics.players.release", lambda df: None)
    ratings_df = compute_daily_elo_ratings(
        make_archive_df(
            spark, [match(), match(seconds=86_400, tags=("#P3", "#P4"), winner=1)]
        )
    )
    assert collect_sorted_rows(ratings_df, "utag", "rating") == [
        ("#P1", 1516),
        ("#P2", 1484),
        ("#P3", 1484),
        ("#P4", 1516),
    ]
    for df in written:
        df.collect()
        df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
