"""Patterns against plain regular expressions, the tagger's gradient and accuracy, and masking. All data is made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from depotline.llm import private_data as pd_
from depotline.llm import tagger

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1]))
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and doubled % 10 == 0 or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("a@.1520-+ (é"), max_size=50))
def test_patterns_match_plain_expressions(text):
    assert pd_.pattern_spans(text) == plain_spans(text)


def test_patterns_on_whole_spellings_and_long_runs():
    text = "a.b@x.example.com, 10.0.0.255 1.2.3.256 4111 1111 1111 1111; +1 (555) 555-0100 @no@x.y.z@q.r"
    assert pd_.pattern_spans(text) == plain_spans(text)
    assert pd_.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_gradient_and_marginals():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in tagger.new_parameters(5, 3, 2, 1).items()}
    p["move"], p["first"] = rng.standard_normal((3, 3)), rng.standard_normal(3)
    chars, gold = rng.integers(0, 5, (4, 2)), rng.integers(0, 3, (4, 2))
    _, g = tagger.loss_and_gradient(p, chars, gold)
    for name, value in p.items():
        at = tuple(rng.integers(0, n) for n in value.shape) if not name.endswith("_in") else (chars[1, 0], 1)
        change = []
        for step in (1e-5, -1e-5):
            value[at] += step
            change.append(tagger.loss_and_gradient(p, chars, gold)[0])
            value[at] -= step
        assert abs((change[0] - change[1]) / 2e-5 - g[name][at]) < 1e-6, name
    scores = tagger.label_scores(p, chars)
    paths = {y: p["first"][y[0]] + sum(scores[t, 0, k] for t, k in enumerate(y)) + sum(p["move"][a, b] for a, b in zip(y, y[1:]))
             for y in itertools.product(range(3), repeat=4)}
    assert tuple(tagger.best_labels(p, scores)[:, 0]) == max(paths, key=paths.get)
    assert abs(tagger.marginals(p, scores)[2][0] - np.log(sum(np.exp(v) for v in paths.values()))) < 1e-9


def test_reconciling_takes_the_best_set():
    found = [(0, 0, 10, 0.9), (0, 0, 10, 0.95), (1, 8, 20, 0.99), (2, 19, 30, 0.96), (3, 40, 50, 0.95)]
    assert pd_.reconcile(found) == [(0, 0, 10), (2, 19, 30), (3, 40, 50)]
    assert pd_.reconcile([]) == []


def made_up_texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdehilmnorstu") for _ in range(rng.randrange(2, 9)))
    filler = lambda k: " ".join(word() for _ in range(k))
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    texts = []
    for i in range(n):
        own = [f"{word()}@{word()}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), f"+1 ({digits(3)}) 555-{digits(4)}", f"id{digits(5)}x", f"in {digits(4)},"][i % 5]
        texts.append(f"{filler(rng.randrange(30))} {own} {filler(rng.randrange(30))}")
    return texts


def test_tagger_finds_new_spellings_and_leaves_the_rest(spark):
    rows = [(i, t, 1) for i, t in enumerate(made_up_texts(600, 1))]
    model = pd_.train_tagger(spark.createDataFrame(rows, "doc_id long, text string, found int"))
    hit = wrong = total = 0
    for text in made_up_texts(300, 2):
        spans = pd_.pattern_spans(text)
        new = re.sub(r"\+1 ", "", text)
        phone = [s for s in spans if s[0] == 3]
        more = pd_.all_spans(model, [new])[0]
        added = [new[a:b] for _, a, b in more[1] if (_, a, b) not in more[0]]
        if phone:
            total += 1
            hit += added == [text[phone[0][1] + 3 : phone[0][2]]]
        else:
            wrong += len(added)
    assert hit >= 0.8 * total
    assert wrong <= 3


def test_masking_and_odd_rows(spark):
    rows = [(1, "mail a@b.example now", 20, "x"), (1, "mail a@b.example now", 20, "x"), (2, None, None, None), (3, "", 0, ""), (4, "n" * 50_000 + " 10.1.1.1", 50_009, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    found = {r["doc_id"]: r for r in pd_.find_private_data(docs).collect()}
    assert (found[1]["n_email"], found[1]["spans"], found[2]["spans"], found[4]["spans"]) == (1, "email:5:16", "", "ip:50001:50009")
    masked = {r["doc_id"]: r for r in pd_.mask_private_data(docs).collect()}
    assert (masked[1]["text"], masked[1]["n_chars"], masked[2]["text"]) == ("mail <email> now", 16, None)
    assert pd_.mask_private_data(docs.limit(0)).count() == 0 and pd_.find_private_data(docs.limit(0)).count() == 0


def test_an_address_may_have_thousands_of_leading_zeros():
    text = "0" * 5000 + ".1.1.1 and " + "0" * 5000 + "256.1.1.1"
    assert pd_.pattern_spans(text) == [(1, 0, 5006)]
