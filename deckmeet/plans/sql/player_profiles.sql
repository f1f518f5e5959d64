-- uses: histories
SELECT utag, count(*) AS seats, count(*) FILTER (won) AS wins, count(DISTINCT deck) AS decks,
    first(deck ORDER BY deck_seats DESC, deck) AS main_deck, count(DISTINCT opponent) AS opponents,
    greatest(0, max(run)) AS longest_win_run, max(played_at) AS last_played,
    arg_max(player.trophies, turn) AS last_trophies, arg_max(player.ctag, turn) AS last_ctag
FROM (SELECT *, count(*) OVER (PARTITION BY utag, deck) AS deck_seats FROM histories)
GROUP BY utag
