import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cellwake.llm import queries
from cellwake.llm.decontamination import _NgramIndex, decontaminate, find_contamination
from cellwake.llm.words import TokenizedTexts
from tests.helpers import assert_rows, dicts, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, window=10):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        ids = {
            str(item)
            for start, end in spans
            for item in ngram_index[words[start:end]]
            if item is not None
        }
        yield len(words), {pos for span in spans for pos in range(*span)}, sorted(ids)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_single_or_split_index(
    spark, max_index_bytes
):
    passage = generate_text("item", 24).split()
    items = [
        (10, " ".join(passage[:14])),
        (9, " ".join(passage[8:])),
        (2, "Two words"),
        (None, "nameless"),
        (4, None),
    ]
    items += [(5, "?!"), (2, "Two words"), (6, "é 🍐")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 5)} {',  '.join(passage)} two-WORDS {generate_text(2, 5)} nameless",
        " ".join(passage[:9]),
        "ends with two",
        "words begin this, É 🍐",
        f"{generate_text(3, 60_000)} é\n🍐",
    ]
    docs = with_colliding_columns(
        documents(spark, texts * 2, doc_id=[*range(len(texts) - 1), None] * 2)
    )
    actual = collect_checked_results(
        find_contamination(
            docs, frame(spark, items, ITEMS_SCHEMA), max_index_bytes=max_index_bytes
        )
    )
    assert len(actual) == 2 * len(texts)
    for row, (n_words, hits, ids) in zip(
        actual, brute_force_contamination([row["text"] for row in actual], items)
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hits),
            ids,
        )
        assert row["contaminated"] == bool(hits)
        assert [span["first_word"] for span in row["spans"]] == sorted(
            pos for pos in hits if pos - 1 not in hits
        )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.zeros(len(self.starts), np.uint64)
    )
    index = _NgramIndex.of(
        frame(spark, [("7", "a b")], "item_id STRING, text STRING"), 10
    )
    assert [item_ids for _, _, item_ids in index.search([b"b a c", b"c a b"])] == [
        [],
        ["7"],
    ]


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["É, secret Answer! Keep. secret answer", "clean", None]
    docs = documents(spark, texts).selectExpr("*", "1 AS contaminated")
    benchmark = frame(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    assert dicts(decontaminate(docs, benchmark)) == dicts(docs)[1:]
    cleaned_df = decontaminate(docs, benchmark, "spans")
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select("text", "contaminated"),
        [("É, ! Keep. ", 1), ("clean", 1), (None, 1)],
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), frame(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, ["a", None]), frame(spark, [], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_query_matches_brute_force(spark, data_dir, table_rows):
    docs = table_rows("documents")
    items = [(row["item_id"], row["text"]) for row in table_rows("benchmark")]
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc, (n_words, hits, ids) in zip(
            docs, brute_force_contamination([doc["text"] for doc in docs], items)
        )
    ]
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)
