"""Tests for the quality classifier's held-out accuracy and the shrinkage and use of site priors."""

import random

import pytest

from starloom.llm.quality import score_quality, with_site_priors
from starloom.llm.queries import document_quality, read_table
from tests.llm.corpus import column, generate_text
from tests.support import create_df, collect_tuples

DOCS_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_held_out_accuracy(spark, sample_folder):
    docs, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs, labels_df.filter("doc_id % 3 > 0"), "source", "lang"
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    quality_accuracy, toxicity_accuracy, clean_retention_rate = held_out_df.selectExpr(
        "avg(int((quality_score > 0.5) = (quality = 1)))",
        "avg(int((toxic_score > 0.5) = (toxic = 1)))",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
    ).first()
    assert (
        quality_accuracy >= 0.95
        and toxicity_accuracy >= 0.9
        and clean_retention_rate >= 0.95
    )


def test_priors_shrink_to_corpus_mean_only_for_sparse_sites(spark):
    rows = [(host, host, float(host % 2)) for host in range(10) for _ in range(100)]
    rows += [(10, 10, 1.0), (11, 11, 1.0), (11, 11, 1.0), (1, 12, 1.0)]
    priors_df = with_site_priors(
        create_df(spark, "host long, path long, bad double", rows), ("bad",)
    )
    prior_by_path = dict(collect_tuples(priors_df, "path", "bad_path_prior"))
    assert prior_by_path[10] == pytest.approx(504.5 / 1006)
    assert (
        prior_by_path[0]
        < 0.01
        < prior_by_path[10]
        < prior_by_path[11]
        < 0.9
        < prior_by_path[12]
        < prior_by_path[1]
    )


def test_site_prior_determines_result_when_text_is_uninformative(spark):
    rng = random.Random(11)
    sites = [
        ("good", "a"),
        ("good", "b"),
        ("bad", "a"),
        ("mixed", "fine"),
        ("mixed", "spam"),
    ]
    low_quality_sites = {("bad", "a"), ("mixed", "spam")}
    doc_rows = [(n, generate_text(rng, 40), *sites[n % 5]) for n in range(500)]
    label_rows = [
        (n, int(sites[n % 5] not in low_quality_sites), 0) for n in range(100, 500)
    ]
    scores_df = score_quality(
        create_df(spark, DOCS_SCHEMA, doc_rows),
        create_df(spark, LABELS_SCHEMA, label_rows),
        sample_rows=250,
    )
    assert column(scores_df, "kept")[:100] == [
        sites[n % 5] not in low_quality_sites for n in range(100)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(12)
    # The spam text is synthetic test data.
    doc_rows = [
        (n, generate_text(rng, 30) if n % 3 else "BUY!! $$$ " * (n + 5), None, None)
        for n in range(60)
    ]
    label_rows = [(n, int(n % 3 > 0), None) for n in range(60)] + [
        (0, 1, 0),
        (None, 0, 1),
        (99, None, 0),
    ]
    edge_cases = [
        (None, generate_text(rng, 30)),
        (70, None),
        (71, ""),
        (72, "NOW!! $$$ " * 200_000),
    ]
    edge_cases += [(73, generate_text(rng, 30))] * 2
    docs = create_df(
        spark, DOCS_SCHEMA, doc_rows + [(*row, "h", None) for row in edge_cases]
    )
    scores_df = score_quality(
        docs.selectExpr("*", "1 AS junk", "2 AS kept"),
        create_df(spark, LABELS_SCHEMA, label_rows),
    )
    assert collect_tuples(scores_df, "doc_id", "kept") == [
        (None, True),
        *((n, n % 3 > 0) for n in range(60)),
        *((n, False) for n in (70, 71, 72)),
        *[(73, True)] * 2,
    ]


def test_handles_empty_tables(spark):
    empty_labels_df = create_df(spark, LABELS_SCHEMA, [])
    single_doc_df = create_df(spark, DOCS_SCHEMA, [(1, "words", "h", "p")])
    assert collect_tuples(
        score_quality(single_doc_df, empty_labels_df), "doc_id", "kept"
    ) == [(1, True)]
    assert (
        collect_tuples(
            score_quality(create_df(spark, DOCS_SCHEMA, []), empty_labels_df)
        )
        == []
    )


def test_query_scores_every_document(spark, sample_folder):
    doc_ids = collect_tuples(read_table(spark, sample_folder, "documents"), "doc_id")
    scores_df = document_quality(spark, sample_folder)
    assert (
        collect_tuples(scores_df.filter("quality_score BETWEEN 0 AND 1"), "doc_id")
        == doc_ids
    )
