"""Tests that the built-in corpus queries match their reference SQL on sample, edge-case and empty inputs."""

import pytest

from marque.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, get_physical_plan, run_sql

# Synthetic URLs, most of them deliberately malformed or unusual.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://ORG/",
    "http://org",
    "http://notorg/",
    "x://A.Example.ORG/es/1?q=/#f",
    "https://example.org/ES/",
    "https://example.org/en/12",
    "https://example.org:80/es/",
    "https://É.com/fr/\nx",
    "https://a.com?next=http://b.org/",
    "a://b://c.com/de/",
    "https://myexample.org/es/",
    "https://a.com#/de/",
]

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.url_filter_results: queries.URL_RULE_MATCHES_SQL,
    queries.license_findings: queries.BASE_NOTICES_SQL,
    queries.quality_filter_results: queries.QUALITY_COUNTS_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.packed_pieces,
    queries.document_shards,
    queries.sentencepiece_ids,
    queries.secret_findings,
]
ROW_WISE_QUERIES = [
    queries.url_filter_results,
    queries.license_findings,
    queries.quality_filter_results,
    *QUERIES_WITHOUT_SQL[2:],
]


@pytest.fixture(scope="module")
def corpora(folders, tmp_path_factory):
    labels = [(0, 1), (4, None), (5, 0), (999, 1)]
    return {
        "sample": folders["sf0.01"],
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), EDGE_CASE_TEXTS * 2, labels, EDGE_CASE_URLS
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("none"), []),
    }


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpora, query, corpus):
    columns, expected = run_sql(corpora[corpus], REFERENCE_SQL_BY_QUERY[query])
    result = query(spark, corpora[corpus])
    assert result.columns[: len(columns)] == columns
    assert_same_rows(result.select(*columns), expected)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, corpora, query):
    assert query(spark, corpora["empty"]).collect() == []


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_queries_use_one_udf_pass_and_no_shuffle(spark, corpora, query):
    plan = get_physical_plan(query(spark, corpora["odd"]))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "lang" not in plan
