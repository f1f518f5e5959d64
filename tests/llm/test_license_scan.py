"""Tests that seed-based license scanning matches a brute-force search. The corrupted notices are synthetic."""

import random

import pytest

from deckmeet.llm import queries
from deckmeet.llm.license_notices import NOTICES, Notice
from deckmeet.llm.license_scan import NoticeScanner, find_notices, label_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    get_physical_plan,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support import sort_rows, collect_sorted_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def reference_matches(words, notice):
    """Return (first word index, word count, edit distance) per match, checking every span of up to nine words."""
    spans = [
        (start, stop)
        for stop in range(len(words) + 1)
        for start in range(max(stop - 9, 0), stop)
    ]
    scored_spans = sorted(
        (edit_distance(notice.phrase, " ".join(words[slice(*span)])), *span)
        for span in spans
    )
    matches = []
    for edits, start, stop in scored_spans:
        is_disjoint = not any(
            start < match_start + count and match_start < stop
            for match_start, count, _ in matches
        )
        if (
            edits <= notice.max_edits
            and set(notice.intact.split()) <= set(words[start:stop])
            and (is_disjoint or not edits)
        ):
            matches.append((start, stop - start, edits))
    return matches


def corrupt_phrase(rng, phrase):
    characters = list(phrase)
    for _ in range(rng.randrange(5)):
        pos = rng.randint(0, len(characters))
        characters[pos : pos + rng.randrange(2)] = rng.choices(
            "ab xé", k=rng.randrange(2)
        )
    return "".join(characters)


def test_scanner_matches_brute_force():
    rng, seen_edit_distances = random.Random(1), set()
    notices = [
        Notice("short", "ab ab", 1),
        Notice("loose", "free to usé", 3),
        Notice("numbered", "use it 2", 2, "2"),
    ]
    scanner = NoticeScanner([*notices, notices[0]])
    for _ in range(250):
        text = "".join(
            corrupt_phrase(rng, notice.phrase) + rng.choice(["", " ", " "])
            for notice in rng.choices(notices, k=4)
        )
        total_words, matches = scanner.scan(text.encode())
        expected = sorted(
            (notice.label, *match)
            for notice in notices
            for match in reference_matches(text.split(), notice)
        )
        assert (
            sorted(
                (label, first_word, word_count, edits)
                for _, _, first_word, word_count, label, *_, edits, _ in matches
            )
            == expected
        )
        assert all(
            text[start:stop].split() == text.split()[first_word:][:word_count]
            for start, stop, first_word, word_count, *_ in matches
        )
        assert total_words == len(text.split())
        seen_edit_distances |= {edits for *_, edits in expected}
    assert seen_edit_distances == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT licence.", {"mit"}),
        ("the Apache Li-\ncense, Versi0n 2.0", {"apache-2"}),
        ("GNU General Pubic License (version 3)", {"gpl", "gpl-3"}),
        ("CC-BY-NC-SA", {"cc-by-nc"}),
        ("under the MPL license", set()),
        ("Apache License, Version 1.1", set()),
        ("Apache License version 20", set()),
        ("a bcc by nco, with all rights served", set()),
    ],
)
def test_tolerates_typos_without_matching_other_licenses(text, labels):
    assert {
        match[4] for match in NoticeScanner(NOTICES).scan(text.encode())[1]
    } == labels


@pytest.mark.parametrize(
    "notices",
    [[], [Notice("a", "?!")], [Notice("a", "ab", 2)], [Notice("a", "ab", -1)]],
)
def test_rejects_notices_without_seeds(notices):
    with pytest.raises(ValueError, match="more characters than edits"):
        NoticeScanner(notices)


def test_span_offsets_refer_to_original_text(spark):
    text = "É😀, UNDER\n * the  MIT Licence; cc_by_nc"
    matches_df = find_notices(
        with_conflicting_columns(
            make_docs_df(spark, [(None, text), (1, None), (2, "")])
        )
    )
    assert collect_sorted_rows(matches_df) == [
        (
            None,
            4,
            29,
            1,
            4,
            "mit",
            "under the MIT license",
            "UNDER\n * the  MIT Licence",
            1,
            1 - 1 / 21,
        ),
        (None, 31, 39, 5, 3, "cc-by-nc", "CC BY-NC", "cc_by_nc", 0, 1.0),
    ]


def test_labels_every_row_using_full_text(spark):
    long_text = f"{generate_prose(random.Random(2), 100_000)} All rights reserved."
    rows = [
        (1, None, 0, []),
        (2, "", 0, []),
        (None, "--", 0, []),
        (3, long_text, 100_003, ["all-rights-reserved"]),
    ]
    rows += [
        (4, "under the MIT license, CC BY-SA " * 5000, 35_000, ["cc-by-sa", "mit"])
    ] * 2
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [row[:2] for row in rows])
    ).selectExpr("*", "0 AS licenses")
    result = label_licenses(docs_df).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_words", "licenses"
    ) == sort_rows(rows)
    assert_conflicting_columns_preserved(result)


def test_empty_input_produces_no_notices(spark):
    assert (
        collect_sorted_rows(find_notices(make_docs_df(spark, [])))
        == collect_sorted_rows(label_licenses(make_docs_df(spark, [])))
        == []
    )


def test_license_labels_query_matches_reference_sql_and_extends_base_labels(
    spark, sample_tables, tmp_path
):
    rows = collect_sorted_rows(
        run_corpus_sql(f"{sample_tables}/sf0.01", "SELECT doc_id, text FROM documents")
    )
    fragments = [
        *queries.BASE_PHRASES,
        "cc by",
        "nc",
        "under the MIT licence",
        "\N{KELVIN SIGN}",
        *" \0\x7f\xa0-_0İ\n",
    ]
    rng = random.Random(3)
    rows += [
        (-1, None),
        *(
            (-i, "".join(rng.choices(fragments, k=rng.randrange(20))))
            for i in range(2, 300)
        ),
    ]
    table_dir = write_corpus_table(
        tmp_path, "documents", "doc_id bigint, text string", rows
    )
    labelled_df = queries.license_labels(spark, table_dir)
    expected = run_corpus_sql(table_dir, queries.BASE_LICENSES_SQL)
    assert get_physical_plan(labelled_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(
        result := labelled_df.toArrow(), *expected.column_names
    ) == collect_sorted_rows(expected)
    for base_labels, labels, score in collect_sorted_rows(
        result, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (
            score == 1 if base_labels else (0.8 < score <= 1 if labels else score == 0)
        )
    assert {"gpl,gpl-3", "all-rights-reserved"} <= set(result["labels"].to_pylist())
