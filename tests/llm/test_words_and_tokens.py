"""Spelling variants, toxicity and token alignment on rows made up for the tests, compared with brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest

from recolytics.llm import spelling_variants, token_alignment, toxicity

TEXT_SCHEMA = "doc_id long, text string, word string, n int, score string"


def _paths() -> list[str]:
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, n) for n in (token_alignment.BYTE_TOKENIZER_FILE, token_alignment.VOCABULARY_FILE)]


def _rows(texts):
    """The texts with ids and with columns whose names the operators use themselves."""
    return [(i, text, "x", 1, "y") for i, text in enumerate(texts)]


def _edits_apart(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(40)]
    words = ["stone"] * 12 + ["stones"] * 6 + ["stoness"] * 3
    for stem in stems:  # made-up words and misspellings of them
        at = rng.randrange(len(stem))
        words += [stem] * rng.randint(1, 20) + [stem[:at] + rng.choice("abÿ") + stem[at:]] * rng.randint(1, 9)
        words += [stem[:at] + stem[at + 1 :]] * rng.randint(1, 9) + [stem.upper()]
    rng.shuffle(words)
    texts = [None, "", "12 日本 ...", "z" * 70_000, *(" - ".join(words[i::5]) for i in range(5)), *["again again"] * 2]
    count = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {a: sorted((-count[b], b) for b in count if len(a) < 99 and _edits_apart(a, b) == 1) for a in count}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * count[w] else None for w in count}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_variants.spelling_variants(spark.createDataFrame(_rows(texts), TEXT_SCHEMA).repartition(3)).collect()
    expected = [(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(form[w] != root(w) for w in count if form[w])


def test_two_grams_apart_survive_any_edit():
    rng = random.Random(5)
    frequent = dict.fromkeys(("ab", "aba", "ba", "bab", "b$"), 9)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randint(5, 12)))
        grams = spelling_variants.cut_grams(word, frequent)
        a, b = spelling_variants.rarest_apart(grams, frequent)
        assert a + len(grams[a]) <= b
        apart = [(i, j) for i, g in enumerate(grams) for j in range(i + len(g), len(grams))]
        cost = {(i, j): frequent.get(grams[i], 0) + frequent.get(grams[j], 0) for i, j in apart}
        assert cost[a, b] == min(cost.values())


def test_toxicity_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.judge_toxicity(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.where("held_out").join(labels.select("doc_id", "toxic"), "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.6 * len(caught) > 0
    assert sum(wrong) <= 0.02 * len(wrong)


def test_toxicity_of_odd_texts(spark):
    # made-up insults that recur in the labelled texts
    plain = ["the quiet river walks under seven bright lamps", "paper horses and stones in the rain", "a letter came today"]
    texts = [f"{plain[i % 3]} {i} {'you zorgface' if i % 4 == 0 else 'my friend'} {plain[(i + 1) % 3]}" for i in range(200)]
    odd = [None, "", "日本語 😀", "word " * 60_000, "you zorgface you zorgface", texts[1], texts[1]]
    docs = spark.createDataFrame(_rows(texts + odd), TEXT_SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.judge_toxicity(docs, labels).collect()}
    assert [rows[200 + i].predicted for i in range(len(odd))] == [0, 0, 0, 0, 1, 0, 0]
    assert all(0 <= r.score <= 1 for r in rows.values())
    unlabelled = toxicity.judge_toxicity(docs, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in unlabelled} == {(0.0, 0)}


def test_alignment_matches_whole_text_encodings(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(_paths()[0]), SentencePieceProcessor(model_file=_paths()[1])
    first.encode_special_tokens = True
    sides = token_alignment.byte_level_side(_paths()[0]), token_alignment.piece_side(_paths()[1])
    texts = [
        None, "", " ", "\n", "a\n  b \n\n c  ", "x▁y", "<|endoftext|> <s> </s> hi", "日本語 😀 ß é", "\x1c a\x1d b", "it's 12 3.4 ...\t z",
        "a b　 d\r\n e", "\x00 nul", "long " * 50_000, "unbelievable misalignments", "unbelievable misalignments",
    ]
    links, expected = Counter(), {}
    for i, text in enumerate(texts):
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        ends, spelt = [], []
        for side, tokens in zip(sides, ids, strict=True):
            content = [side.content[t] for t in tokens]
            spelt.append(b"".join(content))
            ends.append({end: k for k, end in enumerate(accumulate(map(len, content)))})
        if {*spelt} != {f" {text}".encode()}:
            expected[i] = (0, 0, [], "")
            continue
        cuts = sorted(ends[0].keys() & ends[1].keys())
        groups, at = [], [0, 0]
        for cut in cuts:
            upto = [x[cut] + 1 for x in ends]
            groups.append("|".join(",".join(map(str, t[i:j])) for t, i, j in zip(ids, at, upto, strict=True)))
            at = upto
        found = [(ids[0][ends[0][c]], ids[1][ends[1][c]]) for c in cuts]
        links.update(found)
        expected[i] = (len(ids[0]), len(ids[1]), found, sha256(";".join(groups).encode()).hexdigest())
    top = {b: max(n for (_, y), n in links.items() if y == b) for _, b in links}
    for r in token_alignment.align_tokenizers(spark.createDataFrame(_rows(texts), TEXT_SCHEMA).repartition(2), *_paths()).collect():
        n_a, n_b, found, digest = expected[r.doc_id]
        best = sum(links[x] == top[x[1]] for x in found)
        assert tuple(r)[1:] == (n_a, n_b, len(found), len(found), best, sum(links[x] for x in found), digest)


@pytest.mark.parametrize("operator", [
    spelling_variants.spelling_variants,
    lambda docs: toxicity.judge_toxicity(docs, docs.selectExpr("doc_id", "n AS toxic")),
    lambda docs: token_alignment.align_tokenizers(docs, *_paths()),
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], TEXT_SCHEMA)).count() == 0
