"""Test that records are routed to their buckets exactly once, regardless of the number of shuffle stages."""

import numpy as np
import pytest
from pyspark import TaskContext

from shortlens.llm import parcels
from shortlens.llm.blocks import map_batches
from shortlens.llm.jaccard import find_near_duplicates
from shortlens.llm.language_model import LanguageModel
from shortlens.llm.repeats import find_repeats
from shortlens.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    collect_ordered_rows,
    prose,
    collect_ordered_spans,
)
from tests.test_lost_tasks import shuffle_and_fail_once

TEXTS = [replace_words(prose(seed % 4, 120), seed, seed % 5) for seed in range(30)] + [
    None,
    "",
    "one",
]


@pytest.mark.parametrize(
    ("buckets", "fan_out", "shuffles"), [(1, 3, 1), (9, 3, 2), (11, 3, 3)]
)
def test_routes_each_record_to_its_bucket_partition_exactly_once(
    spark, monkeypatch, buckets, fan_out, shuffles
):
    def assign_buckets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield ids % buckets, ids, -ids

    def unpack_with_partition_id(batches):
        for ids, negated_ids in parcels.unpack(batches):
            yield np.full(len(ids), TaskContext.get().partitionId()), ids, negated_ids

    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    routed_df = parcels.route(
        shuffle_and_fail_once(spark.range(500, numPartitions=5)),
        assign_buckets,
        buckets,
    )
    assert (
        routed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    result_df = map_batches(
        routed_df, unpack_with_partition_id, "task int, number long, negated long"
    )
    assert_rows_equal(result_df, [(i % buckets, i, -i) for i in range(500)])


def test_streams_hot_key_records_without_data_loss():
    keys = np.array([[7] * 9 + [100 + batch_index % 10] for batch_index in range(30)])
    totals_by_row = {}

    def generate_batches():
        for batch_index, batch_keys in enumerate(keys):
            assert batch_index < 2 or len(totals_by_row) == 9 * batch_index
            yield 10 * batch_index + np.arange(10), batch_keys, np.zeros_like(
                batch_keys
            ), np.ones_like(batch_keys)

    for row_ids, *_, totals in parcels.with_key_totals(
        generate_batches(), common_count=12
    ):
        assert totals_by_row.keys().isdisjoint(row_ids)
        totals_by_row.update(zip(row_ids, totals))
    assert totals_by_row == {
        row_id: 12 if key == 7 else 3 for row_id, key in enumerate(keys.ravel())
    }


def test_duplicates_and_repeats_match_brute_force_with_multi_stage_shuffle_and_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(parcels, "COMMON_COUNT", 6)
    docs_df = materialize(make_documents_df(spark, TEXTS), "documents")
    assert collect_ordered_rows(
        find_near_duplicates(docs_df), "n_shingles", "component_id"
    ) == brute_force.jaccard_clusters(TEXTS, 80, 5)
    assert collect_ordered_spans(
        find_repeats(docs_df), "repeat_spans"
    ) == brute_force.repeat_spans(TEXTS)


def test_language_model_scores_are_independent_of_shuffle_count(
    spark, monkeypatch, tmp_path
):
    docs_df = materialize(make_documents_df(spark, TEXTS), "documents")

    def train_and_score(model_dir):
        return collect_ordered_rows(
            LanguageModel.train(docs_df, str(tmp_path / model_dir)).score(docs_df),
            "n_known",
            "base_score",
            "score",
        )

    single_stage_scores = train_and_score("direct")
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    assert train_and_score("relayed") == single_stage_scores
