"""Tests for the containment search, checked against a brute-force all-pairs comparison."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from staylake.llm import queries
from staylake.llm.decontamination import (
    ContainmentConfig,
    _ItemIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.made_up import table, collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def brute_force_leaks(docs, items):
    def get_shingles(text):
        words = re.findall(r"[\ẃ]+", (text or "").replace("İ", "i").lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    docs, items = (
        [(key, get_shingles(text)) for key, text in rows] for rows in (docs, items)
    )
    return sorted(
        (doc_id, item_id, len(item & doc) / len(item), len(item & doc), len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item and len(item & doc) / len(item) >= 0.8
    )


@pytest.mark.parametrize(
    "settings", [ContainmentConfig(), ContainmentConfig(block_bytes=8000)]
)
def test_finds_items_of_any_length_at_any_position(spark, settings):
    rng = random.Random(1)
    items = [
        prose(rng, length)
        for length in [3, 5, 6, 9, 14, 20, 21, 37, 68, 69, 150, 700] * 3
    ]

    def pad(passage):
        return f"{prose(rng, rng.choice([0, 7, 300]))} {passage} {prose(rng, rng.randrange(9))}"

    texts = [
        pad(apply_random_edits(rng, item, edits))
        for item in items
        for edits in (0, 1, 3, 9)
    ]
    texts += [pad(item.upper().replace(" ", " –\n")) for item in items]
    halves = [(item[: len(item) // 2], item[len(item) // 2 :]) for item in items]
    texts += [f"{second} {prose(rng, 3000)} {first}" for first, second in halves]
    texts += [
        *EDGE_CASE_TEXTS,
        items[0],
        f"{prose(rng, 150_000)} {items[1]} {items[4]}",
    ]
    docs = list(enumerate(texts))
    item_rows = list(enumerate([*items, items[4], *EDGE_CASE_TEXTS]))

    actual = collect_sorted_tuples(
        find_contamination(
            documents(spark, docs), make_benchmark_df(spark, item_rows), settings
        )
    )
    assert actual == brute_force_leaks(docs, item_rows)
    assert len({containment for _, _, containment, _, _ in actual}) > 10


@pytest.mark.parametrize(
    "settings", [ContainmentConfig(), ContainmentConfig(block_bytes=100)]
)
def test_drops_contaminated_rows_by_text_not_id(
    spark, as_on_a_cluster, settings, capsys
):
    item = prose(random.Random(2), 20)
    clean_rows = [(None, None), (None, "fine"), (1, "fine"), (1, "fine")]
    docs = documents(
        spark, [*clean_rows, (1, item), (None, item), (2, item), (2, item)]
    )

    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, item)]), settings
    )
    clean_df.explain()
    assert ("Join" in capsys.readouterr().out) == (settings.block_bytes < len(item))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == clean_rows


def test_memory_is_bounded_when_text_repeats_phrase_shared_by_items():
    rng = random.Random(3)
    prompt = prose(rng, 12)
    items = [f"{prompt} {prose(rng, 15)}" for _ in range(500)]
    index = _ItemIndex(
        pa.table({"item": range(len(items)), "text": items}), ContainmentConfig()
    )

    tracemalloc.start()
    matches = index.matches([f"{prompt} " * 3000 + items[7]])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [[(7, 23, 23)]]
    assert peak_bytes < 32 << 20


def test_batching_hash_functions_does_not_change_matches(monkeypatch):
    rng = random.Random(4)
    items = [prose(rng, length) for length in (5, 30, 200)]
    texts = [
        f"{prose(rng, 500)} {apply_random_edits(rng, item, len(item) // 500)}"
        for item in items
    ]
    index = _ItemIndex(
        pa.table({"item": range(len(items)), "text": items}), ContainmentConfig()
    )
    unbatched_matches = index.matches(texts)

    monkeypatch.setattr("staylake.llm.decontamination._MINIMA_AT_ONCE", 2000)
    assert index.matches(texts) == unbatched_matches and all(unbatched_matches)


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, "just a few more words")]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    assert find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    docs = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = brute_force_leaks(
        docs, [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    )

    assert (
        expected
        and collect_sorted_tuples(queries.benchmark_leaks(spark, sample_dir))
        == expected
    )
