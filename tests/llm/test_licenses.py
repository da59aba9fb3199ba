"""Test the suffix automaton against brute force, and the scanner against SQL and edited notices."""

import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import queries
from staylake.llm.license_texts import TEMPLATES
from staylake.llm.licenses import LicenseScanConfig, scan_licenses
from staylake.llm.sql import LICENSE_MENTIONS
from staylake.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose
from tests.made_up import collect_sorted_tuples

SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SYMBOLS, max_size=4), SYMBOLS)
def test_suffix_automaton_matches_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (seq_id, seq_end): size
            for seq_id, sequence in enumerate(sequences)
            for seq_end in range(1, len(sequence) + 1)
            for size in range(1, min(seq_end, end) + 1)
            if sequence[seq_end - size : seq_end] == text[end - size : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected


def test_detects_label_and_span_for_each_template(spark):
    prefix = "Zoba 😀 " + prose(random.Random(1), 3000) + " zoba\n"
    docs = documents(
        spark, [(n, prefix + text.upper()) for n, (_, text) in enumerate(TEMPLATES)]
    )

    for row in scan_licenses(docs, LicenseScanConfig(phrases=())).collect():
        label, text = TEMPLATES[row.doc_id]
        end = len(prefix) + len(text.rstrip("./"))
        assert (row.labels, row.spans) == ([label], [(label, len(prefix), end, 1.0)])


def test_matches_chain_across_edits_but_not_out_of_order(spark):
    words = dict(TEMPLATES)["bsd"].replace("/", " ").split()
    # One notice with synthetic edits, and one with its halves swapped.
    edited = [
        *words[:9],
        "by",
        "Example",
        "Ltd",
        *words[9:30],
        *words[32:45],
        "x",
        *words[46:],
    ]
    texts = [" ".join(edited), " ".join(words[33:] + words[:33])]
    chained, swapped = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )

    assert chained.labels == ["bsd"] and len(chained.spans) == 1
    assert chained.coverage == pytest.approx(1 - 3 / len(words))
    assert swapped.labels == [] and len(swapped.spans) == 2


def test_license_mentions_match_reference_sql(spark, sample_rows, tmp_path):
    phrase_cases = [
        "MIT-License, mit_license mit mit license; General\nPublic LICENSE",
        "admit license, mit licenses, émit license, MİT license, apache license",
        "ends with mit",
        "license starts",
        "the GNU Lesser General Public License, general public, public license",
        "apache license " * 30_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrase_cases,
        *(row["text"] for row in sample_rows("documents")),
    ]
    rows = [*enumerate(texts), (None, phrase_cases[0]), (6, phrase_cases[0])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )

    findings = queries.license_findings(spark, str(tmp_path))
    assert_same_rows(
        findings.drop("labels", "score"), conn.sql(LICENSE_MENTIONS).to_arrow_table()
    )
    for base, labels, score in collect_sorted_tuples(
        findings, "base_labels", "labels", "score"
    ):
        assert {*base.split(",")} <= {"", *labels.split(",")} and 0 <= score <= 1


def test_empty_table_has_no_findings(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
