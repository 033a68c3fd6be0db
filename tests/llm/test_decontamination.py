from __future__ import annotations

from itertools import combinations

import pytest

from lesionlake.llm import decontamination
from lesionlake.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from lesionlake.llm.queries import contamination_report
from tests.llm.texts import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
)
from tests.tables import index_by_key, read_table_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_overlaps_tolerate_up_to_two_substitutions(spark, capsys):
    words = make_text(1, 13).split()
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    docs = documents(
        spark,
        [
            (n, f"{make_text(n, n % 7)} {text} {make_text(-n, n % 3)}")
            for n, text in enumerate(texts, 2)
        ],
    )
    overlaps_df = find_overlaps(
        docs, documents(spark, [(7, " ".join(words))], ITEMS_SCHEMA)
    )
    assert_no_python_udfs(overlaps_df, capsys)
    expected = [
        (n, 7, n % 7, 13, len(positions))
        for n, positions in enumerate(substitutions, 2)
        if len(positions) < 3
    ]
    assert sorted(overlaps_df.collect()) == expected


def test_items_of_8_to_12_words_tolerate_up_to_one_substitution(spark):
    items = {length: make_text(1000 + length, length) for length in range(8, 13)}
    rows = []
    expected = []
    for length, item in items.items():
        for positions in (
            positions
            for count in range(3)
            for positions in combinations(range(length), count)
        ):
            n = len(rows)
            words = [
                "other" if i in positions else word
                for i, word in enumerate(item.split())
            ]
            rows.append(
                (n, f"{make_text(n, n % 7)} {' '.join(words)} {make_text(-n, n % 3)}")
            )
            if len(positions) < 2:
                expected.append((n, length, n % 7, length, len(positions)))
    assert (
        sorted(
            find_overlaps(
                documents(spark, rows), documents(spark, items.items(), ITEMS_SCHEMA)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(max_passages_per_seed=2)],
    ids=["plain", "lengthened"],
)
def test_overlaps_match_brute_force_on_tiny_vocabulary(spark, seeds):
    def get_windows(text: str) -> list[tuple]:
        words = text.split()
        return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]

    texts, items = [make_text(n, 10 + n, 2) for n in range(40)], [
        make_text(100 + n, 13 + n, 2) for n in range(8)
    ]
    items += [items[7], f"{items[3]} {items[4]}"]
    passages = {
        (window, item_id)
        for item_id, text in enumerate(items)
        for window in get_windows(text)
    }
    expected = {
        (doc_id, item_id, start, 13, n_mismatches)
        for doc_id, text in enumerate(texts)
        for start, window in enumerate(get_windows(text))
        for passage, item_id in passages
        if (n_mismatches := sum(a != b for a, b in zip(window, passage))) <= 2
    }
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(items), ITEMS_SCHEMA),
        seeds,
    )
    assert expected and sorted(overlaps_df.collect()) == sorted(expected)


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    original_with_passages = decontamination._with_passages
    candidate_counts = []

    def spy_with_passages(*args):
        candidates_df = original_with_passages(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(decontamination, "_with_passages", spy_with_passages)
    items = [
        (n, f"{make_text(0, 9 if n % 2 else 7)} {make_text(n, 4)}")
        for n in range(1, 1000)
    ]
    clean_rows = [
        (n, f"{make_text(0, 9)} {make_text(n, 4)}") for n in range(1000, 2000)
    ]
    contaminated_rows = [
        (n, f"{text.rpartition(' ')[0]} other") for n, text in items[:2]
    ]
    overlaps_df = find_overlaps(
        documents(spark, clean_rows + contaminated_rows),
        documents(spark, items, ITEMS_SCHEMA),
    )
    assert sorted(overlaps_df.collect()) == [(1, 1, 0, 13, 1), (2, 2, 0, 11, 1)]
    assert sum(candidate_counts) < 0.01 * len(clean_rows) * len(
        items
    )  # Remaining pairs share an extra word by chance.


def test_handles_short_items_formatting_long_texts_and_edge_cases(spark):
    long_item = make_text(1, 30)
    short_item = make_text(2, 9)
    phrase = "just a phrase"
    items = documents(
        spark,
        [
            (5, long_item),
            (4, long_item),
            (None, short_item),
            (6, phrase),
            (7, None),
            (8, "?!"),
        ],
        ITEMS_SCHEMA,
    )
    contaminated = {
        long_item.upper().replace(" ", ",\n"): ([4, 5], 30),
        f"{make_text(3, 200_000)} {long_item}": ([4, 5], 30),
        f"before {short_item} after": ([], 9),
        short_item.rpartition(" ")[0] + " other": ([], 9),
        "Just a phrase.": ([6], 3),
    }
    rows = with_edge_case_rows(
        [
            *contaminated,
            f"this is {phrase}",
            short_item.rsplit(" ", 2)[0] + " two others",
            "?!",
            make_text(4, 100),
        ]
    )
    docs = documents(spark, rows)
    quoted_item_ids = dict.fromkeys(["Just a phrase.", f"this is {phrase}"], [6])
    expected = [
        (
            doc_id,
            text in contaminated,
            *contaminated.get(text, ([], 0)),
            quoted_item_ids.get(text, []),
        )
        for doc_id, text in rows
    ]
    assert sorted_rows(flag_contaminated(docs, items).collect()) == sorted_rows(
        expected
    )
    filtered_df = drop_contaminated(docs, items)
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        r for r in rows if r[1] not in contaminated
    )
    assert_columns_preserved(filtered_df, docs)
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="break every seed"):
        SpacedSeeds(masks=("1111111",))
    with pytest.raises(ValueError, match="break every seed"):
        SpacedSeeds(short_masks=("11111",))


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, small_dir
):
    report = index_by_key(contamination_report(spark, small_dir), "doc_id")
    items = read_table_rows(small_dir, "benchmark")
    exact_match_ids = {
        document["doc_id"]
        for document in read_table_rows(small_dir, "documents")
        if any(item["text"] in document["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in report.items() if row["contaminated"]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(exact_match_ids)
    )
