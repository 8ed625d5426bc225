"""Tests for near-duplicate, repeated-passage and contamination detection on adversarial synthetic corpora."""

import random

import pytest
from pyspark.sql.functions import count_distinct

from shortlens.llm import jaccard, repeats
from shortlens.llm.decontamination import find_contamination
from shortlens.llm.groups import find_connected_components
from shortlens.llm.spans import remove_spans
from shortlens.scratch import materialize
from tests import brute_force as graphs
from tests.helpers import NO_BROADCAST, assert_rows_equal, settings
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    collect_ordered_rows,
    prose,
    collect_ordered_spans,
)
from tests.test_lost_tasks import shuffle_and_fail_once


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2)])
def test_clusters_match_brute_force_near_similarity_threshold(spark, percent, width):
    rng = random.Random(percent)
    num_edits = (100 - percent) // (2 * width)
    bases = [prose(seed, 130) for seed in range(3)]
    texts = [
        replace_words(
            rng.choice(bases), seed, rng.randint(num_edits - 1, 2 * num_edits)
        )
        for seed in range(200)
    ]
    texts += [numbered_words(step * 11, step * 11 + 104) for step in range(20)]
    # At 80%, sharing 80 of 100 shingles is a match but 79 is not; sizes 52 and 64 fall in different bands.
    sizes = {1000: (104, 84), 2000: (104, 83), 3000: (68, 56)}
    texts += [
        numbered_words(start, start + size) for start in sizes for size in sizes[start]
    ]
    passages = [prose(seed, 25) for seed in range(10, 19)]
    texts += [
        " ".join(passages[i] for i in sorted(rng.sample(range(9), rng.randint(4, 8))))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    result_df = jaccard.find_near_duplicates(
        shuffle_and_fail_once(make_documents_df(spark, texts)),
        percent,
        width,
        tile_side=16,
    )
    assert collect_ordered_rows(
        result_df, "n_shingles", "component_id"
    ) == brute_force.jaccard_clusters(texts, percent, width)


def test_large_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    base_text = prose(0, 150)
    pair_counts = []
    original_links = jaccard._SimilarityJoin._links
    texts = [replace_words(base_text, seed, 1) for seed in range(1000)] + [
        prose(1, 30)
    ] * 1000
    texts += [prose(2, 40) + prose(seed, 40) for seed in range(10, 1010)]

    def count_and_compare(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_links", count_and_compare)
    with settings(spark, NO_BROADCAST):
        actual = collect_ordered_rows(
            jaccard.find_near_duplicates(make_documents_df(spark, texts)),
            "component_id",
            "is_representative",
        )
    component_ids = [0] * 1000 + [1000] * 1000 + list(range(2000, 3000))
    assert actual == [
        (component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]
    assert sum(pair_counts) < 2000


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard.find_near_duplicates(make_documents_df(spark, []), percent=0)


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(0)
    nodes = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:300]),
    ]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(150)]
    result_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert_rows_equal(
        result_df,
        graphs.components({node for edge in edges for node in edge}, edges).items(),
    )


@pytest.mark.parametrize("length", [5, 45, 200])
def test_repeats_match_brute_force_near_min_length_and_in_periodic_text(spark, length):
    rng = random.Random(length)
    source = prose(0, 3000)
    starts = rng.sample(range(len(source) - 300), 120)
    texts = [source] + [
        f"<{start}{source[start : start + length + rng.randint(-2, 2)]}{start}>"
        for start in starts
    ]
    texts += [
        unit * (length // len(unit) + extra)
        for extra, unit in enumerate(["0", "1", "23", "456789", "abc " * 9])
    ]
    texts += [
        f"{letter}{letter * 400}{prose(1, 9)}"
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    full_text = prose(2, 300, "ru")
    texts += [full_text[:70], full_text[70:140], full_text]
    result_df = repeats.find_repeats(
        shuffle_and_fail_once(make_documents_df(spark, texts)), length
    )
    assert collect_ordered_spans(result_df, "repeat_spans") == brute_force.repeat_spans(
        texts, length
    )


def test_boundaries_of_passage_shared_by_all_documents_do_not_skew_shards(
    spark, monkeypatch
):
    texts = [
        f"{prose(seed, 30)} {prose(0, 60)} {prose(-seed, 9, 'de')}"
        for seed in range(1, 300)
    ]
    group_sizes = []
    original_find_repeats = repeats._repeats_in_pieces

    def record_group_sizes(pieces_df, *args):
        group_sizes.extend(
            count
            for _, count in pieces_df.groupBy("anchor")
            .agg(count_distinct("piece"))
            .collect()
        )
        return original_find_repeats(pieces_df, *args)

    monkeypatch.setattr(repeats, "_repeats_in_pieces", record_group_sizes)
    result_df = repeats.find_repeats(
        materialize(make_documents_df(spark, texts), "documents"), shard_pieces=20
    )
    assert collect_ordered_spans(result_df, "repeat_spans") == brute_force.repeat_spans(
        texts
    )
    assert max(group_sizes) <= 20


def test_remove_spans_returns_exact_bytes_and_valid_utf8_text(spark):
    cases = [
        ("aé漢b", [(2, 4)]),
        ("abcdef", [(4, 6), (0, 2), (1, 3)]),
        ("é", None),
        (None, []),
        ("😀", [(3, 4)]),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases)],
        "doc_id long, text string, spans array<struct<start: long, end: long>>",
    )
    expected = [
        (b"a\xc3\xbc\xa2b", "ab"),
        (b"d", "d"),
        ("é".encode(), "é"),
        (b"", ""),
        (b"\xf0\x9f\x98", ""),
    ]
    assert (
        collect_ordered_rows(remove_spans(docs_df, "spans"), "kept_bytes", "kept_text")
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [1, 4 << 20])
def test_contamination_matches_brute_force_for_overlapping_and_repetitive_items(
    spark, shard_bytes
):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("abCé7") + rng.choice([" ", "-", "_\n"])
            for _ in range(num_words)
        )

    texts = [make_text(rng.randrange(60)) for _ in range(60)] + ["a " * 500, None]
    items = [(f"q{i}", make_text(rng.randint(3, 9))) for i in range(40)] + [
        ("echo", "a " * 50),
        ("new", "a z"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id string, text string")
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, window=4, shard_bytes=shard_bytes
    )
    assert collect_ordered_rows(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items, 4)


def test_removing_hit_spans_strips_benchmark_text(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "one two three"), (2, "three four")], "item_id long, text string"
    )
    result_df = find_contamination(
        make_documents_df(spark, ["clean", "é: One, TWO three four! é three-four"]),
        benchmark_df,
    )
    assert collect_ordered_rows(remove_spans(result_df, "hit_spans"), "kept_text") == [
        ("clean",),
        ("é: ! é ",),
    ]
