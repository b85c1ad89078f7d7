"""Quality figures against a plain count of each text, and host verdicts on small made-up corpora."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm import quality

# Texts made up for the tests.
ODD = [None, "", " ", "\n\n", "a", "a b c d", "x y z w v\nx y z w v", "é # è\t*$\r\né # è\t*$\r\n", "a\x00b c\x85d   e",
       "one two three four five " * 40, "line\nline\n line\nline", "# * $ % & | < >", "😀 😀 😀 😀 😀 😀 😀"]


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(inside))


def figures(texts: list[str | None], block: int) -> list[tuple[int, ...]]:
    import pyarrow as pa

    from depotline.llm.words import text_blocks

    rows = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), block):
        found = quality.block_figures(data, offsets)
        rows += zip(*(found[name].tolist() for name in quality.FIGURES))
    return rows


def test_figures_of_odd_texts_in_blocks_of_any_size():
    for block in (1, 50, 1 << 20):
        assert figures(ODD, block) == [plain(t) for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\t#é"), max_size=60), max_size=6))
def test_figures_match_a_plain_count(texts):
    assert figures(texts, 64) == [plain(t) for t in texts]


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, host string")


def test_hosts_of_failing_documents_go_and_small_hosts_keep_their_good_ones(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "bad.example", good if i % 10 == 0 else "x", None) for i in range(200)]
    rows += [(1000 + i, f"fine{i % 5}.example", good, "a column of the same name as one used inside") for i in range(300)]
    rows += [(2000, "tiny.example", "x", None), (2001, "tiny.example", good, None), (3000, None, good, None), (3001, None, None, None)]
    docs = corpus(spark, rows + rows[-1:])
    verdict = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs).collect()}
    kept = {i for i, k in verdict.items() if k}
    assert kept == {*range(1000, 1300), 2001, 3000}
    left = quality.keep_good_documents(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == kept


def test_no_documents(spark):
    docs = corpus(spark, [])
    assert quality.judge_documents(docs).count() == 0
    assert quality.keep_good_documents(docs).count() == 0


def test_prior_follows_the_spread_between_hosts():
    even = quality.beta_prior(10_000, 1_000, 100, 100 * 10 * 10 / 100)
    split = quality.beta_prior(10_000, 1_000, 100, 10 * 100 * 100 / 100)
    assert abs(even[0] / sum(even) - 0.1) < 0.001
    assert sum(even) > 1_000 > 2 >= sum(split)
