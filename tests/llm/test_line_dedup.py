import math
from collections import Counter, defaultdict

from pyspark.sql.functions import udf

from cellwake.execution import create_literal_df
from cellwake.llm import queries
from cellwake.llm.line_dedup import dedup_lines
from cellwake.llm.similar_lines import _verify_pairs, cluster_similar_lines
from tests.helpers import dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    least_reachable,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)


def shingles(line):
    encoded = line.encode("utf-16-be")
    return {encoded[i : i + 16] for i in range(0, max(len(encoded) - 15, 1), 2)}


def find_similar_pairs(lines):
    """Yield all pairs with a Jaccard similarity of at least 0.8.

    Uses prefix filtering: such pairs must share one of the rarest 20% of their shingles.
    """
    shingle_sets = {line: shingles(line) for line in lines}
    inverted_index = defaultdict(list)
    frequency = Counter(
        shingle for line_shingles in shingle_sets.values() for shingle in line_shingles
    )
    for line, line_shingles in shingle_sets.items():
        rarest = sorted(
            line_shingles, key=lambda shingle: (frequency[shingle], shingle)
        )[: math.ceil(len(line_shingles) / 5) + 1]
        for candidate in {
            other for shingle in rarest for other in inverted_index[shingle]
        }:
            if (
                len(line_shingles & shingle_sets[candidate])
                / len(line_shingles | shingle_sets[candidate])
                >= 0.8
            ):
                yield line, candidate
        for shingle in rarest:
            inverted_index[shingle].append(line)


def compute_exact_removals(texts):
    """Return the line numbers to remove from each document, assuming perfect recall."""
    numbered_lines = (
        (doc_id, *line)
        for doc_id in sorted(texts)
        for line in enumerate((texts[doc_id] or "").split("\n"))
    )
    occurrences = [
        (doc_id, line_no, line.strip(" \t\r"))
        for doc_id, line_no, line in numbered_lines
        if line.strip(" \t\r")
    ]
    lines = {line for _, _, line in occurrences}
    components = least_reachable(lines, find_similar_pairs(lines))
    seen = set()
    removed = defaultdict(list)
    for doc_id, line_no, line in occurrences:
        if components[line] in seen:
            removed[doc_id].append(line_no)
        seen.add(components[line])
    return removed


def remove_lines(text, line_numbers):
    return text and "\n".join(
        line
        for line_no, line in enumerate(text.split("\n"))
        if line_no not in line_numbers
    )


def test_deduplicates_large_clusters_chains_and_edge_cases(spark):
    common_line = generate_text("common", 60)
    chain = [generate_text("chain", 80)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{replace_random_words(EDGE_CASE_TEXTS[-1], 0, 50)}\n\n  x\r\n\n{'y' * 9}\nHello, world\nHello, world!\n",
        *(
            f"{generate_text(seed, 9)}\n{replace_random_words(common_line, seed, seed % 7)}"
            for seed in range(280)
        ),
        "\n".join(chain[::2] + chain[1::2]),
    ]
    ids = [None, *range(1, len(texts))]
    docs = with_colliding_columns(
        documents(spark, texts + texts[-2:], doc_id=ids + ids[-2:])
    )
    rows = collect_checked_results(dedup_lines(docs, recall=0.99999))
    removed = compute_exact_removals(dict(enumerate(texts)))
    assert len(rows) == len(texts) + 2 and removed[len(EDGE_CASE_TEXTS)] == [0, 2, 4, 6]
    for row in rows:
        text = texts[row["doc_id"] or 0]
        expected_removed = removed[row["doc_id"] or 0]
        assert (row["removed_lines"], row["text"]) == (
            expected_removed,
            remove_lines(text, expected_removed),
        )
        assert row["n_lines"] == (0 if text is None else text.count("\n") + 1)


def test_finds_exact_components_when_clusters_share_an_lsh_bucket(spark):
    base_lines = [generate_text(name, 50) for name in ("one", "two", "three")]
    lines = list(
        dict.fromkeys(
            replace_random_words(base, seed, seed % 8)
            for base in base_lines
            for seed in range(60)
        )
    )
    rows = [(node, line, 1 + (node == 0), [7]) for node, line in enumerate(lines)]
    banded_df = create_literal_df(
        spark, rows, "node LONG, line STRING, copies LONG, bands ARRAY<LONG>"
    )
    actual = dict(
        cluster_similar_lines(
            banded_df, banded_df.select("node", "line"), 8, 0.8
        ).collect()
    )
    edges = [
        (lines.index(left), lines.index(right))
        for left, right in find_similar_pairs(lines)
    ]
    expected = least_reachable(range(len(lines)), edges)
    assert actual == expected and len(base_lines) < len(set(expected.values())) < len(
        lines
    )


def test_each_text_is_read_three_times(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    # Synthetic lines: an exact duplicate, a near duplicate, and two that look similar only if repeated shingles count.
    line = generate_text("line", 80)
    repeated_prefix = f"{generate_text('refrain', 20)} " * 9
    texts = [
        f"x\n{line}",
        f"{replace_random_words(line, 0, 1)}\nx",
        repeated_prefix + generate_text("one", 4),
        repeated_prefix + generate_text("other", 4),
    ]
    docs = documents(spark, texts).withColumn(
        "text", udf(count_read).asNondeterministic()("text")
    )
    removed = {row["doc_id"]: row["removed_lines"] for row in dicts(dedup_lines(docs))}
    assert removed == {0: [], 1: [0, 1], 2: [], 3: []}
    assert read_count.value == 3 * len(texts)


def test_pair_verification_is_exact_and_builds_at_most_two_sets_per_pair(spark, capsys):
    # Synthetic lines of varying length, with and without repeated shingles. Each is paired with its own prefixes
    # to produce similarities near the threshold.
    base_lines = [
        generate_text("plain", 60),
        f"{generate_text('refrain', 8)} " * 3 + generate_text("end", 60),
    ]
    lines = [base[:size] for base in base_lines for size in range(1, 260)]
    candidates = [
        (node, node - gap)
        for node in range(len(lines))
        for gap in (1, 9, 12, 24)
        if node >= gap
    ]
    candidates += [(right, left) for left, right in candidates]
    shingle_sets = list(map(shingles, lines))
    similarity = {
        (left, right): len(shingle_sets[left] & shingle_sets[right])
        / len(shingle_sets[left] | shingle_sets[right])
        for left, right in candidates
    }
    endpoint_exprs = (
        f"struct({side} AS node, {side} AS component) AS {side}" for side in "ab"
    )
    pairs = create_literal_df(spark, candidates, "a LONG, b LONG").selectExpr(
        *endpoint_exprs
    )
    edges = _verify_pairs(
        pairs,
        create_literal_df(spark, enumerate(lines), "node LONG, line STRING"),
        8,
        0.8,
    )
    edges.explain()
    plan = capsys.readouterr().out
    assert sorted(edges.collect()) == sorted(
        pair for pair in candidates if similarity[pair] >= 0.8
    )
    assert 0.8 in similarity.values()
    assert plan.count("array_distinct(") + plan.count("array_union(") == 2


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_has_high_recall_and_no_false_positives(spark, data_dir, table_rows):
    texts = {row["doc_id"]: row["text"] for row in table_rows("documents")}
    removed = compute_exact_removals(texts)
    rows = dicts(queries.deduplicated_lines(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    mismatches = [
        row
        for row in rows
        if row["text"] != remove_lines(texts[row["doc_id"]], removed[row["doc_id"]])
    ]
    assert all(row["n_removed"] < len(removed[row["doc_id"]]) for row in mismatches)
    assert len(mismatches) <= 0.002 * len(rows)
