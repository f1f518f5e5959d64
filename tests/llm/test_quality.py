"""Tests for the weakly supervised quality classifier. All corrupted texts are synthetic."""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from deckmeet.llm import queries
from deckmeet.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from deckmeet.llm.text_profiles import TextProfiles
from deckmeet.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    PRIOR_APPROVALS,
    PRIOR_OBJECTIONS,
    fit_label_model,
    run_em,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

CORRUPTIONS = (
    lambda text: " ".join(f"{word}~~" for word in text.split()),
    lambda text: f"{' '.join(text.upper().split()[:8])}!! " * 12,
    lambda text: " > ".join(text.split()),
    lambda text: "".join(f"{word} " * 9 for word in text.split()[:10]),
)


def generate_corpus(seed, num_clean, num_corrupted):
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(30, 200))
        for _ in range(num_clean + num_corrupted)
    ]
    return texts[:num_clean], [
        CORRUPTIONS[i % 4](text) for i, text in enumerate(texts[num_clean:])
    ]


@pytest.mark.parametrize(
    "on_bad", [[0.65, 0.6, 0.4, 0.68, 0.5], [0.95, 0.9, 0.85, 0.8, 0.75]]
)
def test_label_model_recovers_accuracies_from_votes(on_bad):
    rng = np.random.default_rng(1)
    on_good = [0.99, 0.95, 0.97, 0.9, 0.5]
    is_good = rng.random(200_000) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], on_good, on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(on_bad, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_label_model_detects_rare_and_common_bad_classes_and_ignores_single_bad_vote():
    rng = np.random.default_rng(2)
    bad_vote_probs = np.full((4, 7), 0.01)
    bad_vote_probs[1, :3], bad_vote_probs[2, 3:6], bad_vote_probs[3, 6] = (
        0.99,
        0.9,
        0.99,
    )
    classes = rng.choice(4, 100_000, p=[0.55, 0.34, 0.01, 0.1])
    votes = np.where(rng.random((len(classes), 7)) < bad_vote_probs[classes], BAD, GOOD)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.65, abs=0.005)
    assert model.posterior(np.where(bad_vote_probs > 0.5, BAD, GOOD)) == pytest.approx(
        [1, 0, 0, 1], abs=0.01
    )


def test_em_on_aggregated_votes_matches_row_level_reference():
    rng = random.Random(3)
    weights = ([1, 2, 12], [9, 2, 1])
    rows = [
        rng.choices([BAD, ABSTAIN, GOOD], weights[i % 3 == 0], k=4) for i in range(150)
    ]
    memberships = [[float(BAD not in row), float(BAD in row)] for row in rows]
    for _ in range(100):
        sizes, bad_vote_probs = [1], [[0.5] * 4]
        for class_memberships in zip(*memberships):
            vote_counts = [
                {BAD: PRIOR_OBJECTIONS, ABSTAIN: 0, GOOD: PRIOR_APPROVALS}
                for _ in range(4)
            ]
            for weight, row in zip(class_memberships, rows):
                for counter, vote in zip(vote_counts, row):
                    counter[vote] += weight
            sizes.append(sum(class_memberships) + 1)
            bad_vote_probs.append(
                [
                    counter[BAD] / (counter[BAD] + counter[GOOD])
                    for counter in vote_counts
                ]
            )
        for row, membership in zip(rows, memberships):
            likelihoods = (
                [{BAD: p, GOOD: 1 - p}.get(vote, 1) for p, vote in zip(probs, row)]
                for probs in bad_vote_probs
            )
            joint = [
                size * math.prod(factors) for size, factors in zip(sizes, likelihoods)
            ]
            membership[:] = [p / sum(joint) for p in joint[1:]]
    votes, counts = np.unique(rows, axis=0, return_counts=True)
    model = run_em(votes, counts, np.eye(2)[(votes == BAD).any(axis=1).astype(int)])
    assert model.shares == pytest.approx(np.array(sizes) / sum(sizes), abs=1e-4)
    assert model.objections == pytest.approx(np.array(bad_vote_probs), abs=1e-4)


def test_score_is_sigmoid_of_weighted_features_and_threshold_is_inclusive(spark):
    texts = [text for subset in generate_corpus(7, 4, 4) for text in subset]
    model = QualityModel(None, np.random.default_rng(4).normal(size=1 << 10), 0.25)
    docs = make_docs_df(spark, enumerate(texts))
    expected = []
    for text in texts:
        _, indices, values = TextProfiles(pa.array([text])).features(10)
        assert sum(value**2 for value in values) == pytest.approx(4)
        expected.append(
            1
            / (
                1
                + math.exp(
                    -0.25
                    - sum(model.weights[i] * value for i, value in zip(indices, values))
                )
            )
        )
    assert [
        score
        for _, score in collect_sorted_rows(
            docs.select("doc_id", quality_score("text", model))
        )
    ] == pytest.approx(expected)
    zero_model = QualityModel(None, np.zeros(1 << 10), 0.0)
    assert [
        filter_by_quality(docs, zero_model, threshold).count()
        for threshold in (0.5, math.nextafter(0.5, 1))
    ] == [len(texts), 0]


def test_statistics_are_normalized_by_word_count_per_text():
    texts = pa.array(
        ["so so so so", None, "so | LOUD, fine.", "pfft, hm strengths café"]
    )
    statistics = TextProfiles(texts).statistics()
    assert {name: values.tolist() for name, values in statistics.items()} == {
        "words": [4, 0, 4, 4],
        "plain": [1, 0, 0.5, 1],
        "shouted": [0, 0, 0.25, 0],
        "letterless": [0, 0, 0.25, 0],
        "symbolic": [0, 0, 0.25, 0],
        "punctuated": [0, 0, 0.75, 0.25],
        "unvoiced": [0, 0, 0, 0.5],
        "clustered": [0, 0, 0, 0.5],
        "reused": [0.75, 0, 0, 0],
        "echoed": [0.75, 0, 0, 0],
        "recent": [0.75, 0, 0, 0],
        "looped": [0.25, 0, 0, 0],
    }


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text for subset in generate_corpus(1, 3, 4) for text in subset]
    rows, *batch_features = TextProfiles(pa.array(texts)).features(12)
    for row, text in enumerate(texts):
        _, *single_features = TextProfiles(pa.array([text])).features(12)
        assert all(
            np.array_equal(single, batched[rows == row])
            for single, batched in zip(single_features, batch_features)
        )


@pytest.mark.parametrize("copies", [0, 300])
def test_classifies_held_out_texts_even_with_heavily_duplicated_bad_text(spark, copies):
    clean, corrupted = generate_corpus(2, 480, 120)
    train_df = make_docs_df(
        spark, enumerate([*clean, *corrupted, *corrupted[:1] * copies, None, ""])
    )
    model = fit_quality_model(with_conflicting_columns(train_df), sample_rows=400)
    clean, corrupted = generate_corpus(3, 100, 40)
    good_rows = [
        *enumerate(clean),
        (0, clean[0]),
        (None, clean[1]),
        (-1, generate_prose(random.Random(4), 60_000)),
    ]
    bad_rows = [*enumerate(corrupted), (-2, None), (-3, ""), (-4, " \n")]
    result = filter_by_quality(
        with_conflicting_columns(make_docs_df(spark, good_rows + bad_rows)), model
    ).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(good_rows)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("texts", [0, 1, 200])
def test_model_trained_without_bad_texts_keeps_clean_texts(spark, texts):
    model = fit_quality_model(
        make_docs_df(spark, enumerate(generate_corpus(5, texts, 0)[0]))
    )
    assert (
        filter_by_quality(
            make_docs_df(spark, enumerate(generate_corpus(6, 50, 0)[0])), model
        ).count()
        == 50
    )
    assert filter_by_quality(make_docs_df(spark, []), model).count() == 0


def test_quality_scores_query_agrees_with_unseen_labels(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.01"
    keep_by_doc_id = dict(
        collect_sorted_rows(queries.quality_scores(spark, table_dir), "doc_id", "keep")
    )
    labels = collect_sorted_rows(
        run_corpus_sql(table_dir, "SELECT doc_id, quality FROM labels")
    )
    assert (
        np.mean([keep_by_doc_id[doc_id] for doc_id, quality in labels if quality])
        >= 0.99
    )
    assert (
        np.mean([keep_by_doc_id[doc_id] for doc_id, quality in labels if not quality])
        <= 0.05
    )


def test_rejects_gibberish_not_seen_in_training(spark, sample_tables):
    rng = random.Random(8)
    alphabets = ["bcdfghjklmnpqrstvwxz", string.ascii_lowercase] * 10
    texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(100)
        )
        for alphabet in alphabets
    ]
    texts += [f"{text.capitalize()}." for text in texts]
    model = fit_quality_model(
        queries.read_table(spark, f"{sample_tables}/sf0.01", "documents")
    )
    assert (
        collect_sorted_rows(
            filter_by_quality(make_docs_df(spark, enumerate(texts)), model)
        )
        == []
    )
