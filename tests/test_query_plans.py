"""Test the queries' physical plans for predicate pushdown, column pruning, and shuffle counts."""

import re

import pytest

from marque.queries import all_queries
from tests.support import get_physical_plan

QUERIES = all_queries()

EXPECTED_SHUFFLE_COUNTS = {
    "approx_stratified_folds": 0,
    "bigram_counts": 0,
    "extract_vin_features": 0,
    "fold_tfidf_features": 0,
    "hashed_bigrams": 0,
    "map_labels_chain": 0,
    "ngram_counts": 0,
    "tfidf_bigrams": 0,
    "approx_distinct_vins": 1,
    "conflict_report": 1,
    "fill_labels_in_order": 1,
    "infer_labels_per_vin": 1,
    "latest_runs": 1,
    "make_from_wmi": 1,
    "vectorize_new_vins": 1,
    "candidate_mean_accuracy": 2,
    "pending_cv_fits": 2,
    "vote_best_params": 2,
    "best_inner_candidates": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_shuffle_count(spark, folders, name):
    plan = get_physical_plan(QUERIES[name](spark, folders["sf0.001"]))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[name]


def test_lookup_pushes_filter_down_to_scan(spark, folders):
    assert "PushedFilters: [In(vin" in get_physical_plan(
        QUERIES["lookup_vin_records"](spark, folders["sf0.001"])
    )


@pytest.mark.parametrize(
    "name", ["confused_model_pairs", "conflicts_after_mapping", "served_accuracy"]
)
def test_model_queries_prune_unused_record_columns(spark, folders, name):
    read_schemas = re.findall(
        r"vin_records.*ReadSchema: (\S+)",
        get_physical_plan(QUERIES[name](spark, folders["sf0.001"])),
    )
    assert read_schemas == ["struct<vin:string,model:string>"]


def test_finished_run_scores_are_filtered_before_shuffle(spark, folders):
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        get_physical_plan(QUERIES["pending_cv_fits"](spark, folders["sf0.001"])),
    )


def test_bigrams_are_hashed_once(spark, folders):
    assert (
        get_physical_plan(QUERIES["hashed_bigrams"](spark, folders["sf0.001"])).count(
            "ArrowEvalPython"
        )
        == 1
    )
