import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from eventclass.llm.dedup.lines import dedup_lines
from eventclass.llm.dedup.word_edits import _meet_in_blocks
from eventclass.llm.queries import deduplicated_lines
from tests.llm.support import (
    make_documents_df,
    random_words,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.builders import append_parquet_file


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    mismatch_pos = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), None
    )
    if mismatch_pos is None:
        return abs(len(left) - len(right)) <= max_edits
    steps = [(1, 1), (1, 0), (0, 1)]
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[mismatch_pos + a :], right[mismatch_pos + b :], max_edits - 1
        )
        for a, b in steps
    )


def brute_force_dedup(rows, max_edits):
    seen, result = [], {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_within_edit_distance(line, earlier, max_edits) for earlier in seen
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        result[doc_id] = (
            "\n".join(retained_lines),
            text.count("\n") + 1 - len(retained_lines),
        )
    return result


def mutate_line(rng, line):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [
                0,
                len(line),
                len(line) // 2,
                rng.randint(0, len(line)),
                rng.randint(0, len(line)),
            ]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("edits", "longest"), [(0, 20), (1, 90), (2, 14)])
def test_character_edit_dedup_matches_brute_force(spark, edits, longest):
    rng = random.Random(edits)
    originals = ["".join(rng.choices("ab é😀", k=length)) for length in range(longest)]
    rows = [
        (doc_id, "\n".join(mutate_line(rng, rng.choice(originals)) for _ in range(8)))
        for doc_id in range(120)
    ]
    result = dedup_lines(make_documents_df(spark, rows), edits)
    assert not uses_python_worker(result)
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in result.collect()
    } == brute_force_dedup(rows, edits)


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(("edits", "word_edits"), [(0, 1), (1, 3), (1, 8)])
def test_word_edit_dedup_matches_brute_force(spark, edits, word_edits):
    rng, lines = random.Random(word_edits), []
    for size in [
        *range(1, 18),
        23,
        24,
        31,
        32,
        47,
        48,
        64,
        *([80, 120, 162] if word_edits > 3 else []),
    ]:
        original = rng.choices(random_words(rng, rng.choice([3, 50])), k=size)
        for _ in range(10):
            words = list(original)
            for _ in range(rng.randint(0, min(word_edits, size // 5) + 1)):
                pos = rng.choice(
                    [
                        0,
                        len(words),
                        rng.randint(0, len(words)),
                        rng.randint(0, len(words)),
                    ]
                )
                words[pos : pos + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 1)
                )
            lines.append(rng.choice([" ", " ", " \t"]).join(words) or "word")
    rng.shuffle(lines)

    def is_near_duplicate(line, earlier):
        line_words = line.split()
        earlier_words = earlier.split()
        max_distance = min(
            word_edits, max(min(len(line_words) // 5, 3), len(line_words) // 20)
        )
        is_candidate = (
            max_distance > 0
            and abs(len(line_words) - len(earlier_words)) <= max_distance
        )
        return is_within_edit_distance(line, earlier, edits) or (
            is_candidate
            and word_edit_distance(line_words, earlier_words) <= max_distance
        )

    expected = [
        any(is_near_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    result = dedup_lines(
        make_documents_df(spark, enumerate(lines)), edits, word_edits
    ).orderBy("doc_id")
    assert [row.removed_lines for row in result.collect()] == expected


def test_query_removes_very_long_line_with_three_word_edits(spark, tmp_path):
    words = random_words(random.Random(0), 20_000)
    edited = [
        *words[:10],
        "inserted",
        *words[10:7_000],
        *words[7_001:19_000],
        "replaced",
        *words[19_001:],
    ]
    original_text = " ".join(words) + "\nyes"
    edited_text = " ".join(edited) + "\nno"
    rows = [(None, original_text), (1, edited_text), (1, edited_text), (2, None)]
    result = deduplicated_lines(
        spark,
        append_parquet_file(tmp_path, "documents", rows, "doc_id long, text string"),
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        original_text,
        "no",
        "no",
        None,
    ]


def test_lines_without_similar_candidates_are_not_materialized(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    file_sizes = []

    def write_and_record_sizes(writer, uri, **options):
        original_write(writer, uri, **options)
        file_sizes.extend(file.stat().st_size for file in Path(uri).glob("*.parquet"))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(random_words(rng, 2_000))) for doc_id in range(100)]
    assert sorted(dedup_lines(make_documents_df(spark, rows), 1, 3).collect()) == [
        (*row, 0) for row in rows
    ]
    assert 0 < sum(file_sizes) < sum(len(text) for _, text in rows) / 20


def test_finds_near_duplicates_with_shared_prefix_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("eventclass.llm.dedup.word_edits._BLOCK_LINES", 5)
    lines = [f"read more about topic{i} page{i} part{i}" for i in range(40)]
    # The copies differ in the second segment, so they join to their originals only on the shared prefix (a hot key).
    copies = [line.replace("page", "sheet") for line in lines]
    result = dedup_lines(
        make_documents_df(spark, enumerate(lines + copies)), 0, 1
    ).orderBy("doc_id")
    assert [row.removed_lines for row in result.collect()] == [0] * 40 + [1] * 40


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of candidate line pairs each join produces before filtering."""
    pair_counts = []

    def join_and_count_pairs(probe_df, index_df):
        pairs = _meet_in_blocks(probe_df, index_df)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(
        "eventclass.llm.dedup.word_edits._meet_in_blocks", join_and_count_pairs
    )
    return pair_counts


def test_lines_sharing_only_a_prefix_avoid_all_pairs_join(spark, meetings):
    lines = [f"read more about topic{i} page{i} part{i}" for i in range(1_000)]
    copies = [line.replace("page", "paragraph") for line in lines[::10]]
    result = dedup_lines(
        make_documents_df(spark, enumerate(lines + copies)), 0, 1
    ).orderBy("doc_id")
    assert [row.removed_lines for row in result.collect()] == [0] * 1_000 + [1] * 100
    assert 0 < sum(meetings) < 10 * len(lines)


def test_near_duplicates_after_dissimilar_first_line_avoid_all_pairs_join(
    spark, meetings
):
    lines = [
        "read more about some other thing",
        *(f"read more about it {i} here" for i in range(2_000)),
    ]
    result = dedup_lines(make_documents_df(spark, enumerate(lines)), 0, 1).orderBy(
        "doc_id"
    )
    assert [row.removed_lines for row in result.collect()] == [0, 0] + [1] * 1_999
    assert 0 < sum(meetings) < len(lines) ** 2 / 10


def test_hot_key_splitting_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("eventclass.llm.dedup.word_edits._CROWD_LINES", 3)
    monkeypatch.setattr("eventclass.llm.dedup.word_edits._PORTION_GROWTH", 8)
    rng = random.Random(0)
    prefix = random_words(rng, 7)
    vocabulary = random_words(rng, 12)
    lines = [
        prefix + rng.choices(vocabulary + prefix[:2], k=rng.randint(0, 10))
        for _ in range(250)
    ]
    expected = [
        any(
            word_edit_distance(line, earlier) <= min(len(line) // 5, 3)
            for earlier in lines[:i]
        )
        for i, line in enumerate(lines)
    ]
    result = dedup_lines(
        make_documents_df(spark, enumerate(map(" ".join, lines))), 0, 3
    ).orderBy("doc_id")
    assert [row.removed_lines for row in result.collect()] == expected


def test_removes_near_duplicates_of_already_removed_lines(spark):
    rows = [
        (1, "page 10\nfirst"),
        (2, "page 11\n\nsecond\nsecond"),
        (3, "page 21\n\nthird"),
    ]
    result = dedup_lines(make_documents_df(spark, rows)).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        "page 10\nfirst",
        "\nsecond",
        "\nthird",
    ]


def test_detects_single_edit_anywhere_in_very_long_line(spark):
    line = "".join(random.Random(0).choices("abcdefgh ", k=300_000))
    rows = enumerate(
        [line, line[:-1], line[:200_000] + "!" + line[200_000:], "!" + line + "!"]
    )
    result = dedup_lines(make_documents_df(spark, rows)).orderBy("doc_id")
    assert [row.removed_lines for row in result.collect()] == [0, 1, 1, 0]


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"{i} {i}" for i in range(30_000)]
    text = "\n".join([*lines, *lines, *(f"{line}." for line in lines)])
    assert dedup_lines(make_documents_df(spark, [(1, text)])).collect() == [
        (1, "\n".join(lines), 60_000)
    ]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice\nno id"),
        (3, "twice\nno id"),
        (3, "same id"),
        (4, " \n "),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "doc",
        "row",
        "line",
        "lines",
        "kept",
        "a.b",
        "removed_lines",
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    actual = result.collect()
    assert {(row.doc, row.line, row["a.b"]) for row in actual} == {
        ("own doc", "own line", "own a.b")
    }
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "same id", 0),
        (3, "twice", 1),
        (3, "twice", 1),
        (4, " \n ", 0),
    ]
    assert sorted(
        ((row.doc_id, row.text, row.removed_lines) for row in actual), key=str
    ) == [
        *expected,
        (None, "no id", 0),
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
