"""Tests for quality metrics against a Python reference, and for rules against labelled documents."""

import re
from collections import Counter

from casetrack.llm import queries
from casetrack.llm.quality import QualityRule, assess_quality, filter_by_quality
from casetrack.session import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, plan_of, random_texts, collect_row_counts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_python_reference(spark, samples, tmp_path):
    short_texts = random_texts(
        ["a ", "a ", "b\n", "A ", "\n", "\r", "#", "é", " ", "😀"], 1500
    )
    rows = (
        edge_case_rows()
        + read_sample_rows(spark, samples / "sf0.001")
        + list(enumerate(short_texts))
    )
    report = queries.quality_report(spark, write_tables(spark, tmp_path, rows))
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert_rows(report.drop("kept", "failed_rules"), expected)
    assert report.where("base_failed AND kept").isEmpty()
    assert not re.search("Exchange|Python|Arrow", plan_of(report))


def test_each_violation_reports_only_its_own_rule(spark):
    valid_text = generate_text(1, 200)
    lines = [generate_text(n, 12).replace("\n", " ") for n in range(20)]
    cases = {
        "": valid_text,
        "too_short": generate_text(1, 49),
        "repetitive": f"{valid_text} {valid_text}".replace("\n", " "),
        "odd_word_length": " ".join(f"the {n:040}" for n in range(40)),
        "symbols": valid_text.replace(" ", "# ", 30),
        "shouting": valid_text.upper(),
        "no_stop_words": " ".join(f"item{n}" for n in range(80)),
        "repeated_lines": valid_text.replace("\n", " ") + "\nHome" * 4,
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    assessed = assess_quality(make_documents_df(spark, list(enumerate(cases.values()))))
    actual = assessed.selectExpr("doc_id", "array_join(failed_rules, ',')", "kept")
    assert_rows(actual, [(n, name, not name) for n, name in enumerate(cases)])


def test_bounds_are_inclusive_and_unlisted_language_skips_stop_word_rule(spark):
    rows = [(1, "uno due tre", "it"), (2, "uno due tre", "en"), (3, "uno due", "it")]
    documents = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    rules = [
        QualityRule("length", "n_words", 3, 3),
        QualityRule("stop", "stop_word_ratio", least=0.1),
    ]
    assert_rows(filter_by_quality(documents, rules), rows[:1])


def test_filter_preserves_all_columns(spark):
    documents = make_documents_df(spark, edge_case_rows())
    assert collect_row_counts(filter_by_quality(documents)) == collect_row_counts(
        documents.where("length(text) > 100")
    )
    assert filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_filter_decisions_agree_with_labels(spark, samples):
    labels = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    report = queries.quality_report(spark, f"{samples}/sf0.01").where("NOT base_failed")
    confusion_matrix = collect_row_counts(
        report.join(labels, "doc_id").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
