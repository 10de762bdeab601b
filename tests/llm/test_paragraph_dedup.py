"""Tests for removing paragraphs and passages duplicated from an earlier document."""

import textwrap

from rxintake.llm.clustering import TaskLimits
from rxintake.llm.paragraph_dedup import remove_repeated_paragraphs
from rxintake.llm.queries import repeated_paragraphs
from rxintake.llm.spans import NO_ID
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_prose,
    records,
    read_sample_texts,
    get_removed_spans,
    encode_utf8,
    with_colliding_columns,
)


def _assert_matches_brute_force(rows):
    texts = encode_utf8(row["text"] for row in rows)
    ids = [NO_ID if row["doc_id"] is None else row["doc_id"] for row in rows]
    expected = brute_force.find_duplicate_paragraphs(list(zip(ids, texts)), 50)
    for row, text, spans in zip(rows, texts, expected):
        assert get_removed_spans(row) == spans
        expected_text = (
            brute_force.remove_spans(text, spans).decode() if spans else row["text"]
        )
        assert row["kept_text"] == expected_text


def test_query_matches_brute_force(spark, sample_dir):
    texts = encode_utf8(read_sample_texts(sample_dir))
    expected = []
    for doc_id, spans in enumerate(
        brute_force.find_duplicate_paragraphs(list(enumerate(texts)), 50)
    ):
        deduped_text = brute_force.remove_spans(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                deduped_text.decode(),
                len(texts[doc_id]) - len(deduped_text),
                len(spans),
            )
        )
    rows = records(repeated_paragraphs(spark, sample_dir))
    assert [tuple(row.values()) for row in rows] == expected


def test_removes_near_duplicates_and_copied_passages_and_handles_edge_cases(spark):
    words = generate_prose(0, 120).split()
    passage = generate_prose(1, 50)
    short_paragraph = generate_prose(2, 49)
    near_duplicate = " ".join(
        "other" if i % 45 == 40 else word for i, word in enumerate(words)
    )
    long_text = generate_prose(3, 120_000)
    texts = [
        f"{' '.join(words)}\n{generate_prose(4, 90)} {passage} {generate_prose(5, 90)}\n{short_paragraph}",
        f"Café\n{near_duplicate}\nEnd",
        "Né " + passage.replace(" ", "\n", 20) + " fin",
        f"{short_paragraph}\n{generate_prose(6, 70)}\n{generate_prose(6, 70)}",
        *EDGE_CASE_TEXTS,
        *[
            long_text,
            long_text[400_000:401_000],
            generate_prose(7, 60),
            generate_prose(7, 60),
            generate_prose(7, 60),
        ],
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    rows = records(
        remove_repeated_paragraphs(
            with_colliding_columns(create_documents_df(spark, texts, ids))
        )
    )
    deduped_texts = [row["kept_text"] for row in rows]
    assert deduped_texts[:10] == [
        texts[0],
        "Café\n\nEnd",
        "Né  fin",
        texts[3],
        *EDGE_CASE_TEXTS,
    ]
    assert deduped_texts[-3:] == [generate_prose(7, 60), generate_prose(7, 60), ""]
    _assert_matches_brute_force(rows)


def test_deduplicates_boilerplate_variants_across_all_documents(spark):
    boilerplate = generate_prose(8, 70)
    texts = [
        f"{generate_prose(seed, 30)}\n{replace_random_words(boilerplate, seed, seed % 3)}"
        for seed in range(9, 160)
    ]
    limits = TaskLimits(block_texts=8)
    _assert_matches_brute_force(
        records(
            remove_repeated_paragraphs(create_documents_df(spark, texts), limits=limits)
        )
    )


def test_removes_every_copy_of_passage_from_later_documents(spark):
    passage = generate_prose(200, 55)
    repeated_passage = " ".join([passage] * 13)
    texts = [
        f"{generate_prose(201, 80)} {passage} {generate_prose(202, 80)}",
        f"Né {repeated_passage} fin",
        repeated_passage,
    ]
    rows = records(remove_repeated_paragraphs(create_documents_df(spark, texts)))
    assert [row["kept_text"].split() for row in rows] == [
        texts[0].split(),
        ["Né", "fin"],
        [],
    ]
    _assert_matches_brute_force(rows)


def test_removes_near_duplicate_paragraph_regardless_of_line_wrapping(spark):
    def build_wrapped_paragraph(seed, middle_word, width):
        words = generate_prose(seed, 70).split()
        return textwrap.fill(" ".join([*words[:35], middle_word, *words[36:]]), width)

    texts = [
        build_wrapped_paragraph(210, "one", 72),
        f"Café\n\n{build_wrapped_paragraph(210, 'two', 40)}\n \nEnd",
        f"{generate_prose(211, 60)}\n{build_wrapped_paragraph(210, 'three', 72)}\n",
        build_wrapped_paragraph(210, "four", 10_000),
        *build_wrapped_paragraph(210, "|", 72).split("|"),
    ]
    rows = records(
        remove_repeated_paragraphs(create_documents_df(spark, texts).coalesce(1))
    )
    expected = [
        texts[0],
        "Café\n\n\n \nEnd",
        f"{generate_prose(211, 60)}\n\n",
        "",
        *texts[4:],
    ]
    assert [row["kept_text"] for row in rows] == expected
    _assert_matches_brute_force(rows)


def test_deduplicates_paragraphs_shorter_than_window(spark):
    short_paragraph = generate_prose(220, 20)
    texts = [
        short_paragraph,
        f"Café\n{short_paragraph}\nEnd",
        f"{generate_prose(221, 40)} {short_paragraph} {generate_prose(222, 40)}",
    ]
    rows = records(
        remove_repeated_paragraphs(
            create_documents_df(spark, texts), paragraph_words=20
        )
    )
    assert [row["kept_text"] for row in rows] == [
        short_paragraph,
        "Café\n\nEnd",
        texts[2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_paragraphs(create_documents_df(spark, []))) == []
