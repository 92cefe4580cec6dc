import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array_insert, array_join, col, lit

from eventclass.llm.dedup import jaccard_links
from eventclass.llm.dedup.components import connected_components
from eventclass.llm.dedup.divide_skip import InvertedIndex
from eventclass.llm.dedup.jaccard import drop_near_duplicates, jaccard_join
from eventclass.llm.queries import near_duplicate_groups
from eventclass.operators.relational import create_local_df
from eventclass.runtime.workspace import scratch_tables
from eventclass.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    make_documents_df,
    random_words,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows, width, threshold):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def collect_by_doc_id(df):
    return {row.doc_id: tuple(row)[1:] for row in df.collect()}


@pytest.mark.parametrize("seed", range(5))
def test_inverted_index_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 40))).astype(np.uint64)
        for _ in range(700)
    ]
    index = InvertedIndex(sets)
    for query in sets[:40]:
        candidate_ids = range(rng.integers(0, 30), rng.integers(30, 701))
        min_overlap = int(rng.integers(1, len(query) + 1))
        overlaps = {
            set_id: len(np.intersect1d(query, sets[set_id])) for set_id in candidate_ids
        }
        actual = dict(
            zip(*index.search(query, min_overlap, candidate_ids), strict=True)
        )
        assert actual == {
            set_id: count for set_id, count in overlaps.items() if count >= min_overlap
        }


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(3, 0.9, 2_000), (5, 0.8, 500_000), (1, 0.5, 1_000)],
)
def test_matches_brute_force_on_incrementally_edited_copies(
    spark, width, threshold, block
):
    rng = random.Random(width)
    passage = random_words(rng, 60)
    texts = [
        random_words(rng, length) + passage * (length % 2)
        for length in (1, 2, 3, 4, 9, 20, 61, 100, 150)
    ]
    while len(texts) < 300:
        words = rng.choice(texts)
        pos = rng.randint(0, len(words))
        texts.append(
            words[:pos]
            + random_words(rng, rng.randint(0, 1))
            + words[pos + rng.randint(0, 1) :]
        )
    rows = list(zip(rng.sample(range(1000), 300), map(" ".join, texts), strict=True))
    result = jaccard_join(
        make_documents_df(spark, rows), width, threshold, block_shingles=block
    )
    assert collect_by_doc_id(result) == brute_force_jaccard(rows, width, threshold)


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    original_tiles = jaccard_links._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard_links, "_tiles", tiles_spy)
    words = lit(random_words(random.Random(0), 150))
    text = array_join(
        array_insert(
            words, (col("id") % 150 + 1).cast("int"), col("id").cast("string")
        ),
        " ",
    )
    result = jaccard_join(
        spark.range(10_000).select(col("id").alias("doc_id"), text.alias("text")),
        3,
        0.9,
    )
    assert result.groupBy("component_id", "n_links").count().collect() == [
        (0, 9_999, 10_000)
    ]
    assert tile_row_counts == [0]


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        read_with_inferred_schema(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_doc_id(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_jaccard(rows, 3, 0.9)


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    short_doc = [f"w{i}" for i in range(12)]
    long_doc = random_words(random.Random(0), 120_000)
    texts = [None, "", " \t\x0b\n", "A b", "a\x0cB", "É", "é", "a\xa0b", "a\x00", "a"]
    texts += map(
        " ".join,
        [
            short_doc,
            short_doc[:11],
            long_doc,
            long_doc[5_000:],
            long_doc[:60_000] + long_doc[:60_000:-1],
        ],
    )
    rows = list(enumerate(texts))
    actual = collect_by_doc_id(jaccard_join(make_documents_df(spark, rows), 3, 0.9))
    assert actual == brute_force_jaccard(rows, 3, 0.9)
    assert [actual[doc_id] for doc_id in (1, 4, 6, 11)] == [
        (0, 1, 0),
        (1, 3, 1),
        (1, 6, 0),
        (9, 10, 1),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "x y"),
        (5, "x y"),
        (5, "x y"),
        (7, "X  y"),
        (5, "same id"),
        (None, "no id"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "doc",
        "row",
        "leads",
        "profile",
        "set_id",
        "n_links",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, "same id"), (5, "x y"), (8, None), (9, None), (None, "no id")]
    assert (
        sorted(((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str)
        == expected
    )


def test_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(300), 300)
    paths = [nodes[:200], nodes[200:]]
    edges = [
        (max(pair), min(pair)) for path in paths for pair in itertools.pairwise(path)
    ]
    with scratch_tables(spark, "test") as checkpoint:
        actual = connected_components(
            create_local_df(spark, edges, "node long, parent long"), checkpoint
        ).collect()
    assert sorted(actual) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
