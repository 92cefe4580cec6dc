import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from eventclass.llm.common.batches import SMALL_BATCHES
from eventclass.llm.packing.sequences import assemble_sequences, tokenize_and_split
from eventclass.operators.relational import create_local_df
from eventclass.runtime.workspace import materialize
from tests.llm.support import random_text, with_conflicting_columns
from tests.support.builders import append_parquet_file
from tests.support.session import simulate_executor_loss

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A made-up insult.
TOXIC_WORD = "zorgle"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a test corpus in which documents 0-99 are clean and 100-129 are toxic.

    Document 130 is an exact duplicate of document 0, 131 and 133 are near duplicates of it, and 132 quotes it.
    """
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 20) for _ in range(100)]
    texts += [
        f" {TOXIC_WORD} ".join(random_text(rng, 2) for _ in range(6)) for _ in range(30)
    ]
    near_duplicate = texts[0] + " With more words."
    # A near duplicate with different line breaks can only be detected by shingle similarity.
    texts += [
        texts[0],
        near_duplicate.replace(". ", ".\n"),
        f"{texts[0]}!\nA line of its own.",
        near_duplicate,
    ]
    append_parquet_file(
        corpus_dir,
        "labels",
        [(doc_id, int(doc_id >= 100)) for doc_id in range(60, 120)],
        "doc_id long, toxic int",
    )
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    return append_parquet_file(corpus_dir, "documents", rows, DOCUMENT_SCHEMA)


def test_each_stage_consumes_previous_output_despite_executor_loss(
    spark, data_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(writer, *args, **options):
        original_write(writer, *args, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    non_toxic, line_deduped, doc_deduped, mixed, packed = results
    assert sorted(row.doc_id for row in non_toxic) == [*range(100), 130, 131, 132, 133]
    assert sorted(row.doc_id for row in line_deduped) == [*range(100), 131, 132]
    assert max(line_deduped) == (132, "A line of its own.", "en", "a", 18)
    assert sorted(row.doc_id for row in doc_deduped) == [*range(100), 132]
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "ab"
    }
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.05) and set(
        mixed
    ) <= set(doc_deduped)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    new_session = spark.newSession()
    assert sorted(
        row[:5] for row in corpus_pipeline.run(new_session, data_dir).collect()
    ) == sorted(r[:5] for r in packed)
    assert not any(new_session.conf.get(setting, None) for setting in SMALL_BATCHES)


def test_near_duplicate_with_word_edits_in_multiple_lines_is_removed_before_mixing(
    spark, data_dir
):
    rng = random.Random(2)
    lines = [random_text(rng, 3 + 3 * i).split() for i in range(9)]
    edited_lines = [list(words) for words in lines]
    for num_edits, words in enumerate(edited_lines):
        for pos in rng.sample(range(len(words)), num_edits):
            words[pos] = "changed"
    texts = ["\n".join(map(" ".join, text)) for text in (lines, edited_lines)]
    docs = create_local_df(
        spark,
        [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    for name in ("line_dedup", "jaccard_join"):
        docs = materialize(dict(STAGES)[name](spark, docs, data_dir), name)
    assert [(row.doc_id, row.text) for row in docs.collect()] == [(0, texts[0])]


def test_sequences_can_be_assembled_from_packing_output_alone(spark, data_dir):
    rows = [
        (doc_id, random_text(random.Random(doc_id), 10**doc_id), "en", "a", None)
        for doc_id in range(4)
    ]
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    packed = materialize(dict(STAGES)["packing"](spark, docs, data_dir), "packing")
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = {}
    for row in packed.collect():
        actual[row.doc_id, row.piece] = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert zlib.crc32(row.ids) == row.ids_crc32
    assert actual == {
        (row.doc_id, row.piece): row.ids for row in tokenize_and_split(docs).collect()
    }


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("toxicity", [None, 1, 2, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("mixing", [None, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, doc_ids):
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(random.Random(1), 10_000)),
    ]
    docs = create_local_df(
        spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
    )
    input_df = with_conflicting_columns(
        docs, "row", "score", "size", "removed_lines", "length"
    )
    stage = dict(STAGES)[name]
    result = stage(spark, input_df, data_dir)
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes and result.columns == DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result.collect()) == Counter(doc_ids)
    assert stage(spark, input_df.limit(0), data_dir).collect() == []
