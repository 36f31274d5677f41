from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from arrears.llm import jaccard
from arrears.llm.minhash import LshBanding, HashedWords
from arrears.llm.passages import (
    cut_words,
    remove_repeated_passages,
    find_repeated_spans,
)
from arrears.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_words,
    generate_text,
)


def get_ngrams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def are_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def brute_force_remaining_words(texts):
    removed_positions = {doc_id: set() for doc_id in texts}
    seen = set()
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        ngrams, start = get_ngrams(text.split(), 50), 0
        removed_positions[doc_id].update(
            *(range(i, i + 50) for i, ngram in enumerate(ngrams) if ngram in seen)
        )
        seen.update(ngrams)
        for words in map(bytes.split, text.split(b"\n")):
            if len(words) >= 50:
                paragraphs[doc_id, start, start + len(words)] = set(
                    get_ngrams(words, 5)
                )
            start += len(words)
    similar_pairs = (
        pair
        for pair in combinations(paragraphs, 2)
        if are_similar(*map(paragraphs.get, pair))
    )
    for (doc_id, start, end), (canonical_id, *_) in find_connected_components(
        paragraphs, similar_pairs
    ).items():
        removed_positions[doc_id].update(
            range(start, end) if doc_id > canonical_id else ()
        )
    return {
        doc_id: [
            w
            for i, w in enumerate(texts[doc_id].split())
            if i not in removed_positions[doc_id]
        ]
        for doc_id in texts
    }


def test_tuned_lsh_has_high_recall_at_threshold_and_no_false_positives():
    banding = LshBanding.tuned(0.8, recall=0.999, most_hashes=64)
    assert banding == LshBanding(bands=14, rows=4)
    # Two edits change 10 of 90 shingles, giving a Jaccard similarity of exactly 0.8.
    originals = [generate_text(n, 94) for n in range(3_000)]
    texts = [*originals, *(replace_words(text, [20, 60], "x") for text in originals)]
    words = HashedWords([text.encode() for text in texts])
    original_keys, edited_keys = np.split(
        banding.keys(*words.shingles(*words.paragraphs(50), 5)), 2
    )
    assert (original_keys == edited_keys).any(axis=1).mean() >= 0.997
    assert len(np.unique(original_keys)) == original_keys.size


def test_tiled_jaccard_components_match_brute_force(spark, tiny_hot_keys, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SIDE", 16)
    rng = random.Random(1)
    sets = {
        n: set(range(start, start + 27))
        for n, start in enumerate(rng.sample(range(170), 90))
    }
    sets |= {100: set(range(900, 927)), 101: set(range(10)) | set(range(800, 817))}
    buckets = {n: [n % 2, 2 + n % 3] for n in sets}
    rows = [(n, list(sets[n]), buckets[n], n % 5) for n in sets]
    schema = (
        "id bigint, elements array<bigint>, buckets array<bigint>, centrality bigint"
    )
    sets_df = materialize(spark.createDataFrame(rows, schema))
    candidate_pairs = (
        (a, b) for a, b in combinations(sets, 2) if set(buckets[a]) & set(buckets[b])
    )
    expected = find_connected_components(
        sets, ((a, b) for a, b in candidate_pairs if are_similar(sets[a], sets[b]))
    )
    assert (
        find_connected_components(
            sets, jaccard.find_jaccard_edges(sets_df, 0.8).collect()
        )
        == expected
    )
    assert 5 < len(set(expected.values())) < 80


@pytest.mark.parametrize(
    ("spans", "rest"),
    [
        ([], b" a b\nc  d\n\ne "),
        ([(0, 1)], b"b\nc  d\n\ne "),
        ([(1, 2), (4, 5)], b" a\nc  d"),
        ([(2, 4)], b" a b\n\ne "),
        ([(0, 9)], b""),
    ],
)
def test_cut_words_preserves_line_breaks_around_spans(spans, rest):
    assert cut_words(b" a b\nc  d\n\ne ", spans) == rest


def test_passage_deduplication_matches_brute_force(spark, tiny_hot_keys):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 96)
    long_text = generate_text(3, 20_000)
    texts = {
        1: f"{generate_text(10, 30)} {passage} {generate_text(11, 30)}\n{paragraph}",
        2: f"{generate_text(12, 70)} {passage} {generate_text(13, 5)}",
        3: passage.replace(" the ", "\nthe\t"),
        4: f"{generate_text(14, 9)} {generate_text(1, 49)} {generate_text(15, 9)}",
        5: f"Title\n{replace_words(paragraph, [30, 65], 'x')}\nEnd",
        6: replace_words(paragraph, [10, 30, 65, 80], "x"),
        7: replace_words(paragraph, range(0, 96, 12), "y"),
        8: f"{generate_text(16, 60)}\n{generate_text(16, 60)}",
        9: long_text,
        10: f"{generate_text(17, 3)} {long_text[-900:]}",
        **dict(enumerate(EDGE_CASE_TEXTS, 20)),
        **{
            n: f"{generate_text(n, n % 40)} {generate_text(4, 80)} {generate_text(-n - 999, 20)}"
            for n in range(100, 140)
        },
        **{
            n: replace_words(generate_text(5, 90), [n % 40, 45, 89 - n % 7], "z")
            for n in range(200, 240)
        },
        **dict.fromkeys(range(300, 320), "la " * 70),
    }
    docs = documents(spark, [*texts.items(), (2, texts[2]), (None, passage)])
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == [*docs.columns, "removed_spans", "removed_words"]
    rows = deduped_df.collect()
    actual = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(texts) + 2 and actual[None] == passage
    assert actual[2] == f"{generate_text(12, 70)} {generate_text(13, 5)}"
    assert [actual[doc_id] for doc_id in (3, 5, 6)] == ["", "Title\nEnd", ""]
    assert all(
        actual[doc_id] == texts[doc_id] for doc_id in (1, 4, 7, 8, 9, *range(20, 27))
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = brute_force_remaining_words(encoded)
    for row in (row for row in rows if row.doc_id):
        assert (row.text or "").encode().split() == expected[row.doc_id]
        assert row.removed_words == len(encoded[row.doc_id].split()) - len(
            expected[row.doc_id]
        )


def test_texts_with_same_id_are_deduplicated_independently(spark):
    passage = generate_text(1, 60)
    paragraph = generate_text(2, 96)
    same_id_passage = generate_text(3, 70)
    expected_by_text = {
        f"{passage} {generate_text(10, 90)}": generate_text(10, 90),
        f"{generate_text(11, 20)}\n{replace_words(paragraph, [30, 65], 'x')}": generate_text(
            11, 20
        ),
        **{
            text: text
            for text in (
                generate_text(12, 200),
                same_id_passage,
                f"{same_id_passage} more",
                "short",
                None,
            )
        },
    }
    canonical_row = (1, f"{passage}\n{paragraph}")
    deduped_df = remove_repeated_passages(
        documents(spark, [canonical_row, *((2, text) for text in expected_by_text)])
    )
    expected = [
        canonical_row,
        *((2, expected_text) for expected_text in expected_by_text.values()),
    ]
    assert_same_rows(collect_rows(deduped_df.select("doc_id", "text")), expected)


def test_spans_use_word_offsets_and_merge_when_adjacent(spark):
    first_passage = generate_text(1, 60)
    second_passage = generate_text(2, 50)
    docs = documents(
        spark,
        [
            (1, first_passage),
            (2, second_passage),
            (3, f"a b c {first_passage} {second_passage} d"),
        ],
    )
    assert find_repeated_spans(docs).collect() == [(3, 0, 3, 113)]
