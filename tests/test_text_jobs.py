import gzip

import pytest

from cellwake.plans import text_jobs as jobs
from tests.helpers import assert_rows, lines, read_output_lines, write_text

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_word_count_reports_token_counts_and_counters(spark, folder):
    texts = ["pear, Pear, pear", "", ", , ", ", fig, , lime,x, , ", "a\tb"]
    result = jobs.word_count(
        spark, write_text(folder("in"), one=texts[:2], two=texts[2:]), folder("out")
    )
    assert read_output_lines(folder("out")) == [
        "\t3",
        "Pear\t1",
        "a\tb\t1",
        "fig\t1",
        "lime,x\t1",
        "pear\t2",
    ]
    assert_rows(result.counters, [(5, len("".join(texts)), 9, 6)])


def test_empty_input_overwrites_output_and_reports_zero_counters(spark, folder):
    jobs.count_tokens(lines(spark, ["earlier"]), folder("out"))
    assert_rows(
        jobs.word_count(spark, write_text(folder("in")), folder("out")).counters,
        [(0, 0, 0, 0)],
    )
    assert read_output_lines(folder("out")) == []


def test_count_tokens_splits_on_only_five_whitespace_characters(spark, folder):
    counts_df = jobs.count_tokens(
        lines(spark, [" a\t\tb\r\na\f", "a\xa0b\x0b", "", None]), folder("out")
    ).counts
    assert_rows(counts_df, [("a", 2), ("b", 1), ("a\xa0b\x0b", 1)])


def test_tokens_are_bucketed_by_byte_length_and_sorted_across_files(spark, folder):
    short_tokens = [f"{i:05d}" for i in range(60)]
    long_tokens = ["Belém", *[f"word{i:02d}" for i in range(60)]]
    jobs.word_count(
        spark,
        write_text(
            folder("in"), words=[", ".join(reversed(short_tokens + long_tokens))]
        ),
        folder("out"),
        short_bytes=5,
    )
    assert read_output_lines(folder("out/bucket_no=0")) == [
        f"{token}\t1" for token in short_tokens
    ]
    assert read_output_lines(folder("out/bucket_no=1")) == [
        f"{token}\t1" for token in long_tokens
    ]


def test_pairs_are_sorted_by_key_bytes_then_numeric_value(spark, folder):
    first_lines = [
        "b, 10",
        "b, 8",
        "a, +7",
        "🍐, 1",
        "a, 2147483647",
        "a",
        "a, 2147483648",
        "a,  1",
    ]
    second_lines = ["a, 007, more", "～, 1", "a, -2147483648", ", 0", "B, 1"]
    assert (
        jobs.sort_distinct(
            spark,
            write_text(folder("in"), first=first_lines, second=second_lines),
            folder("out"),
            folder("bad"),
        )
        == 3
    )
    expected = [
        ", 0",
        "B, 1",
        "a, -2147483648",
        "a, 7",
        "a, 2147483647",
        "b, 8",
        "b, 10",
        "～, 1",
        "🍐, 1",
    ]
    assert read_output_lines(folder("out")) == expected
