"""Test that models detect patterns injected into synthetic matches without false positives."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from deckmeet.models import features
from deckmeet.models.accounts import score_accounts
from deckmeet.models.completion import evaluate_deck_completion, suggest_cards
from deckmeet.models.embeddings import build_card_embeddings
from deckmeet.models.job_cpu import cross_validate_cpu
from deckmeet.models.inner_products import top_k_inner_products
from deckmeet.models.recommender import recommend
from deckmeet.models.rigging import detect_deck_aware_pairing
from deckmeet.models.winner import predict_winners
from tests.builders import DECK_A, DECK_B, DECK_C, make_archive_df, make_df, match
from tests.support import collect_sorted_rows

SECONDS_PER_DAY = 86_400
SECOND_DAY = "2024-01-02"


def encode_deck(cards):
    return "".join(f"{card:02x}" for card in sorted(cards))


DECKS = [encode_deck(range(8 * n, 8 * n + 8)) for n in range(12)]


def test_flags_deck_aware_pairing_but_not_trophy_based_pairing(spark):
    rng, rows = random.Random(1), []
    for n in range(1500):
        tags, deck_idx, level = (f"#a{n}", f"#b{n}"), rng.randrange(6), rng.randrange(2)
        rigged_row = match(
            DECKS[deck_idx], DECKS[(deck_idx + 1) % 6], tags=tags, trophies=(None, 0)
        )
        level_decks = rng.choices(DECKS[3 * level : 3 * level + 3], k=2)
        rows += [
            rigged_row | {"game_mode": "rigged"},
            match(*level_decks, tags=tags, trophies=(5000 * level,) * 2),
        ]
    result_df = detect_deck_aware_pairing(make_archive_df(spark, rows))
    assert collect_sorted_rows(result_df, "game_mode", "deck_aware") == [
        ("open", False),
        ("rigged", True),
    ]


def test_winner_model_trains_only_on_matches_before_cutoff(spark):
    train_rows = [
        match(DECK_A, DECK_C, winner=0),
        match(DECK_C, DECK_A, winner=1, trophies=(None, 5)),
    ] * 300
    test_rows = [match(DECK_A, DECK_C, winner=1, seconds=SECONDS_PER_DAY)] * 2000
    assert min(
        collect_sorted_rows(
            predict_winners(make_archive_df(spark, train_rows + test_rows), SECOND_DAY),
            "p_seat0",
        )
    ) > (0.9,)
    assert collect_sorted_rows(
        predict_winners(make_archive_df(spark, test_rows[:1]), SECOND_DAY), "p_seat0"
    ) == [(0.5,)]


def test_completion_backs_off_to_single_cards_and_to_popularity(spark):
    decks_df = make_df(
        spark, "deck string, seats bigint", [(DECK_A, 3), (DECK_B, 2), (DECK_C, 9)]
    )
    expected = {
        "00010203040506": "07",
        "000102030405ff": "06",
        "0001020304feff": "05",
        "f0f1f2f3f4f5f6": "10",
    }
    assert (
        dict(
            collect_sorted_rows(
                suggest_cards(
                    decks_df,
                    make_df(spark, "core string", [(core,) for core in expected]),
                )
            )
        )
        == expected
    )


def test_completion_returns_no_rows_without_training_data(spark):
    assert (
        collect_sorted_rows(
            evaluate_deck_completion(
                make_archive_df(spark, [match(seconds=SECONDS_PER_DAY)]), SECOND_DAY
            )
        )
        == []
    )


def test_cpu_cross_validation_excludes_held_out_size_from_training(spark):
    cpu_ms_by_size = {
        size: 2000 + 3 * size for size in (10, 100, 1000, 10_000, 100_000)
    } | {500: 7}
    metrics_df = make_df(
        spark,
        "job_name string, map_input bigint, cpu_ms bigint",
        [("job", *row) for row in cpu_ms_by_size.items()],
    )
    assert dict(
        collect_sorted_rows(cross_validate_cpu(metrics_df), "map_input", "predicted_ms")
    )[500] == pytest.approx(3500, rel=1e-4)


def test_recommends_held_out_deck_used_by_similar_players(spark):
    rows, held_out = [], {}
    for n in range(120):
        tag, cluster_decks = f"#{n}", DECKS[4 * (n % 3) :][:4]
        held_out[tag] = cluster_decks.pop(n % 4)
        rows += [match(deck, deck, tags=(tag, None)) for deck in cluster_decks]
    rows.append(match("ff" * 8, "ff" * 8, tags=("#newcomer", None)))
    recommendations = dict(
        collect_sorted_rows(
            recommend(make_archive_df(spark, rows), places=1), "utag", "deck"
        )
    )
    assert sum(
        recommendations[tag] == deck for tag, deck in held_out.items()
    ) >= 0.9 * len(held_out)
    assert recommendations["#newcomer"] in DECKS


def test_cards_in_same_slot_are_mutual_substitutes(spark):
    decks = [
        encode_deck([*range(10 * n, 10 * n + 7), 10 * n + option])
        for n in range(5)
        for option in (7, 8)
    ]
    archive_df = make_archive_df(
        spark, [match(deck, deck) for deck in [*decks, "ff" * 8]]
    )
    substitutes = dict(
        collect_sorted_rows(build_card_embeddings(archive_df), "card", "substitute")
    )
    for n in range(5):
        first = f"{10 * n + 7:02x}"
        second = f"{10 * n + 8:02x}"
        assert (substitutes[first], substitutes[second]) == (second, first)


def test_bot_and_win_traders_have_highest_anomaly_scores(spark):
    rng, player_tags = random.Random(2), [f"#{n}" for n in range(80)]
    rows = [
        match(
            winner=rng.randrange(2),
            seconds=rng.randrange(9 * SECONDS_PER_DAY),
            tags=rng.sample(player_tags, 2),
        )
        for _ in range(900)
    ]
    rows += [
        match(winner=n % 2, seconds=1800 * n, tags=("#bot", rng.choice(player_tags)))
        for n in range(200)
    ]
    rows += [
        match(winner=0, seconds=SECONDS_PER_DAY * (n % 9), tags=("#buyer", "#seller"))
        for n in range(30)
    ]
    top_accounts = collect_sorted_rows(
        score_accounts(make_archive_df(spark, rows)), "score", "utag", "main_trait"
    )[-3:]
    assert {tag: trait for _, tag, trait in top_accounts} == {
        "#bot": "hours",
        "#buyer": "opponents",
        "#seller": "opponents",
    }


def test_detects_small_rigged_mode_alongside_much_larger_fair_mode(spark):
    rng = random.Random(3)
    rigged_rows = [
        match(
            DECKS[deck_idx],
            DECKS[(deck_idx + 1) % 6],
            tags=(f"#{n}", "#b"),
            trophies=(n % 100 * 250, 0),
        )
        | {"game_mode": "x"}
        for n, deck_idx in enumerate(rng.choices(range(6), k=1500))
    ]
    fair_rows = [
        match(*rng.choices(DECKS, k=2), tags=(f"#{n}", "#c")) for n in range(30_000)
    ]
    result_df = detect_deck_aware_pairing(
        make_archive_df(
            spark, [*rigged_rows, *fair_rows, match() | {"game_mode": "lone"}]
        )
    )
    results_by_mode = {
        mode: rest
        for mode, *rest in collect_sorted_rows(
            result_df, "game_mode", "deck_aware", "without_decoy", "accuracy"
        )
    }
    assert results_by_mode["lone"] == [False, 1, None] and results_by_mode["open"][
        :2
    ] == [False, 0]
    assert (
        results_by_mode["x"][0]
        and results_by_mode["x"][1] < 20
        and results_by_mode["x"][2] > 0.75
    )


def test_any_of_thousands_of_popular_decks_can_be_recommended(spark):
    decks = [
        "".join(f"{slot}{digit}" for slot, digit in enumerate(f"{n:08d}"))
        for n in range(2100)
    ]
    rows = [match(deck, deck, tags=("#all", None)) for deck in decks] * 5
    rows += [
        match(deck, deck, tags=(f"#{held_out_idx}", None))
        for held_out_idx in (0, 2099)
        for deck in decks
        if deck != decks[held_out_idx]
    ]
    recommendations_df = recommend(make_archive_df(spark, rows), block_rows=500)
    assert collect_sorted_rows(recommendations_df, "utag", "deck") == [
        ("#0", decks[0]),
        ("#2099", decks[2099]),
    ]


@pytest.mark.parametrize("block_rows", [50, 4000])
def test_norm_bounds_prune_most_pairs_without_changing_top_k(spark, block_rows):
    rng = np.random.default_rng(5)
    items = np.round(rng.normal(size=(600, 4)) * 4000 / np.arange(5, 605)[:, None])
    items = {
        f"{n:03}": item_vector
        for n, item_vector in zip(rng.permutation(620), [*items, *items[:20]])
    }
    queries = {f"#{n}": np.round(rng.normal(size=4) * 9) for n in range(80)} | {
        "#zero": np.zeros(4)
    }
    excluded = {
        (query, item) for query in queries for item in items if rng.random() < 0.1
    }
    excluded |= {
        (query, item)
        for start, query in enumerate(["#0", "#1", "#2"])
        for item in sorted(items)[start:]
    }
    expected = []
    for query, query_vector in queries.items():
        ranked = sorted(
            (-query_vector @ item_vector, item)
            for item, item_vector in items.items()
            if (query, item) not in excluded
        )
        expected += [
            (query, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:3], start=1)
        ]
    vector_dfs = (
        make_df(
            spark,
            f"{key_col} string, vector array<double>",
            [(key, vector.tolist()) for key, vector in vectors.items()],
        )
        for key_col, vectors in (("asker", queries), ("offer", items))
    )
    ranking = top_k_inner_products(
        *vector_dfs,
        make_df(spark, "asker string, offer string", excluded),
        3,
        block_rows,
    )
    assert collect_sorted_rows(ranking.best) == sorted(expected)
    assert 0 < ranking.scored_share < 0.15


def test_rare_decks_influence_recommendations(spark):
    rare_decks = ["e0" * 8, "f0" * 8]
    rows = [match(DECKS[n % 2], DECKS[n % 2], tags=(f"#{n}", None)) for n in range(20)]
    rows += [
        match(rare_decks[n], rare_decks[n], tags=(f"#{n}", f"#fan{n}")) for n in (0, 1)
    ]
    recommendations = dict(
        collect_sorted_rows(
            recommend(make_archive_df(spark, rows), places=1, block_rows=5),
            "utag",
            "deck",
        )
    )
    assert (recommendations["#fan0"], recommendations["#fan1"]) == (DECKS[0], DECKS[1])


def test_finds_substitutes_for_rarest_cards_in_large_vocabulary(spark):
    cards = [
        first + second
        for first in string.ascii_letters
        for second in string.digits + "+-*"
    ][:630]
    card_groups = [cards[start : start + 9] for start in range(0, 630, 9)]
    decks = [
        "".join(group[:7]) + option for group in card_groups for option in group[7:]
    ]
    embeddings_df = build_card_embeddings(
        make_archive_df(spark, [match(deck, deck) for deck in decks])
    )
    substitutes = dict(collect_sorted_rows(embeddings_df, "card", "substitute"))
    assert all(
        (substitutes[first], substitutes[second]) == (second, first)
        for *_, first, second in card_groups
    )


@pytest.mark.parametrize("options", [{}, {"block_rows": 7}])
def test_substitutes_match_brute_force_search_regardless_of_cooccurring_card_count(
    spark, options
):
    rng = random.Random(4)
    decks = [rng.sample(range(120), 8) for _ in range(300)] + [
        range(200, 208),
        [255] * 8,
    ]
    decks_by_card = {
        f"{card:02x}": {n for n, deck in enumerate(decks) if card in deck}
        for card in set().union(*decks)
    }
    assert (
        sum(
            sum(bool(deck_ids & other_ids) for other_ids in decks_by_card.values()) > 40
            for deck_ids in decks_by_card.values()
        )
        == 120
    )
    archive_df = make_archive_df(
        spark, [match(encode_deck(deck), encode_deck(deck)) for deck in decks]
    )
    embeddings = {
        row.card: row for row in build_card_embeddings(archive_df, **options).collect()
    }

    def score_substitute(card, candidate):
        overlap = len(decks_by_card[card] & decks_by_card[candidate]) / min(
            len(decks_by_card[card]), len(decks_by_card[candidate])
        )
        return np.dot(embeddings[card].vector, embeddings[candidate].vector) * (
            1 - overlap
        )

    for card in decks_by_card:
        actual = embeddings[card]
        best_score = max(
            score_substitute(card, candidate)
            for candidate in decks_by_card
            if candidate != card
        )
        assert actual.substitute in decks_by_card.keys() - {card}
        assert (
            score_substitute(card, actual.substitute),
            actual.similarity * (1 - actual.together),
        ) == pytest.approx((best_score, best_score))
    assert embeddings["ff"].substitute == "00"


@pytest.mark.parametrize("examples", [1000, 3000])
def test_training_partition_size_stays_bounded_as_data_grows(
    spark, monkeypatch, examples
):
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def measure_and_fit(estimator, df):
        partition_sizes.extend(
            row["count"]
            for row in df.selectExpr("spark_partition_id() t")
            .groupBy("t")
            .count()
            .collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", measure_and_fit)
    monkeypatch.setattr(features, "EXAMPLES_PER_TASK", 200, raising=False)
    train_df = spark.range(examples, numPartitions=1).selectExpr(
        "double(id % 2) AS label", "array(id % 2) AS tokens"
    )
    train_df = features.with_features(train_df, 2**16)
    scored_df = features.fit_predict_probability(
        train_df, train_df, penalty=1, passes=3
    )
    assert sum(partition_sizes) == examples and max(partition_sizes) <= 250
    assert scored_df.filter("(p > 0.5) = (label = 1)").count() == examples
