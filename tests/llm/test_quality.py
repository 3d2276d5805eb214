"""Tests for the quality filtering rules. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

from phreatic.llm.jobs import quality_report
from phreatic.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    random_text,
    split_on_whitespace,
    write_corpus,
)
from tests.support.tables import read_rows


def _reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def _valid_text(n_words):
    return " ".join(
        "the" if i % 5 == 0 else word
        for i, word in enumerate(random_text(3, n_words).split())
    )


def test_counts_match_python_reference(spark, tmp_path):
    rng = Random(8)
    parts = ["a", "a1", "1", "a\x01", "é", "#", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = EDGE_CASE_ROWS + [
        (100 + n_parts, "".join(rng.choices(parts, k=n_parts)))
        for n_parts in range(400)
    ]
    report_df = quality_report(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert_same_rows(
        report_df.drop("kept", "failed_rules"),
        [(doc_id, *_reference_counts(text)) for doc_id, text in rows],
    )
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark, capsys):
    cases = {
        _valid_text(50): [],
        _valid_text(200_000): [],
        _valid_text(49): ["length"],
        None: ["length"],
        f"{_valid_text(40)} {_valid_text(40)}": ["repetition"],
        f"{_valid_text(60)} {'x' * 900}": ["word_length"],
        _valid_text(60) + "#" * 6: [],
        _valid_text(60) + "#" * 7: ["symbols"],
        f"{_valid_text(60)} {' '.join(map(str, range(1000, 1020)))}": [
            "words_with_letters"
        ],
        _valid_text(60).upper(): ["capitals"],
        random_text(1, 60): ["stop_words"],
        "\nmenu\nhome\n".join(f"the {random_text(seed, 12)}" for seed in range(8)): [
            "duplicate_lines"
        ],
        "- " + _valid_text(60).replace(" the", "\n- the"): ["bullet_lines"],
        _valid_text(60).replace(" the", "...\nthe"): ["ellipsis_lines"],
        _valid_text(60).replace(" the", f"…{' ' * 50}\t\r\nthe"): ["ellipsis_lines"],
    }
    result_df = evaluate_quality(documents(spark, enumerate(cases))).select(
        "doc_id", "failed_rules", "kept", "count"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, failed, not failed, "count")
            for doc_id, failed in enumerate(cases.values())
        ],
    )

    evaluate_quality(spark.range(9).selectExpr("string(id) AS text")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not any(
        operator in plan for operator in ("Python", "Exchange")
    )


def test_accepts_custom_rules(spark):
    rules = [QualityRule("too long", "n_words", most=2)]
    result_df = evaluate_quality(documents(spark, [(1, "a b"), (2, "a b c")]), rules)
    assert_same_rows(
        result_df.select("doc_id", "failed_rules"), [(1, []), (2, ["too long"])]
    )


def test_sample_data_results_agree_with_labels(spark, sample_dir):
    labels = {
        doc_id: bool(quality) for doc_id, quality, _ in read_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in quality_report(spark, sample_dir).collect()
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(row.kept == labels[row.doc_id] for row in rows) >= 0.97 * len(rows)
