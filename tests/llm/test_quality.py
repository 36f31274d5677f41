from __future__ import annotations

import random
import re
from collections import Counter

from arrears.llm import queries, queries_sql
from arrears.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    generate_text,
    fetch_sql_rows,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "#", "😀", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        generate_text(1, 60_000) * 2,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(200)
    ]
    counts_df = evaluate_quality(documents(spark, enumerate(texts))).select(
        "doc_id", *BASE_COUNTS
    )
    assert_same_rows(
        collect_rows(counts_df),
        [
            (doc_id, *compute_expected_counts(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_flags_only_its_own_violations(spark):
    def generate_lines(template):
        return "\n".join(template.format(generate_text(n, 12)) for n in range(10))

    expected = {
        generate_text(1, 50): [],
        f"Home page\n{generate_text(1, 80)}\nHome page": [],
        None: ["too_short"],
        generate_text(1, 49): ["too_short"],
        f"{generate_text(1, 30)} {generate_text(1, 30)}": ["repeated_words"],
        generate_text(1, 60).replace("a", "a" * 30): ["word_length"],
        generate_text(1, 60) + "#" * 7: ["symbols"],
        generate_text(1, 60) + "#" * 6: [],
        generate_text(1, 60).upper(): ["stop_words"],
        generate_text(1, 200) + "\nmenu" * 5: ["repeated_lines"],
        generate_lines("- {}"): ["bullet_lines"],
        generate_lines("{}... \r"): ["ellipsis_lines"],
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    quality_rows = evaluate_quality(docs.withColumnRenamed("row", "KEPT")).collect()
    assert len(quality_rows) == 2 * len(expected) and {
        row.counts for row in quality_rows
    } == {"extra"}
    assert {row.text: row.broken_rules for row in quality_rows} == expected
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        r.text for r in quality_rows if r.kept
    )


def test_custom_rules_replace_defaults(spark):
    docs = documents(spark, [(1, "um dois"), (2, "one two")])
    rules = [QualityRule("portuguese", "n_stop_words", least=1)]
    assert [row.doc_id for row in drop_low_quality(docs, rules, ["um"]).collect()] == [
        1
    ]
    assert drop_low_quality(docs, []).count() == 2
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_document_quality_is_single_pass_and_matches_sql(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    quality_df = queries.document_quality(spark, str(input_dir))
    assert_no_python_udfs(quality_df)
    assert (
        "Exchange" not in get_physical_plan(quality_df)
        and get_physical_plan(quality_df).count("split(") == 1
    )
    counts_df = quality_df.select("doc_id", *BASE_COUNTS, "base_failed")
    assert_same_rows(
        collect_rows(counts_df),
        fetch_sql_rows(queries_sql.BASE_QUALITY_COUNTS, input_dir),
    )
