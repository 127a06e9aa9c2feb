"""The corpus operators on small tables made up for the tests, compared with brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from recolytics.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    ngram_join,
    packing,
    pieces,
    sharding,
    url_filter,
)
from recolytics.llm.components import connected_components

# Made-up texts: copies, near copies, odd white space, no letters, null and empty.
_rng = random.Random(4)
_WORDS = ["stone", "river", "walks", "under", "bright", "seven", "lamps", "quiet", "horse", "paper"]
_BASE = [_rng.choice(_WORDS) + str(_rng.randrange(40)) for _ in range(120)]
TEXTS = [
    None, "", " \t\n", "42 + 1", "one two", "One  two", "ß é 日本語 😀 ▁x",
    " ".join(_BASE), " ".join(_BASE), " ".join([*_BASE[:-1], "changed"]), " ".join(_BASE[:60]), "long " * 9000,
]
SCHEMA = "doc_id long, text string, lang string, hash string, size int, length int, kept string"
ODD = [(i, t, None, "x", 1, 2, "y") for i, t in enumerate(TEXTS)]
OPERATORS = [
    exact_dedup.exact_duplicates,
    language_id.identify_languages,
    ngram_join.similar_groups,
    sharding.assign_shards,
    language_model.score_documents,
    line_dedup.drop_repeated_lines,
    lambda docs: packing.pack_documents(docs, _tokenizer(packing.TOKENIZER_FILE)),
    lambda docs: pieces.encode_texts(docs, _tokenizer(pieces.VOCABULARY_FILE)),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_duplicates_keep_the_largest_id(odd_docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd_docs, bucket_bytes=500).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert rows[i][1:] == (max(same), len(same), i == max(same), digest)


def test_directory_doubles_and_finds_every_prefix():
    directory = exact_dedup.Directory()
    directory.split(0)
    directory.split(1)
    hashes = np.array([0, 1 << 62, -(1 << 63), -1], np.int64)
    assert directory.depth == 2
    assert directory.find(hashes).tolist() == [0, 0, 1, 2]


def test_similar_groups_match_brute_force(odd_docs):
    rule = ngram_join.Similarity(words=4, percent=85)
    sets = [{*ngram_join.shingle_set(t or "", 4).tolist()} for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(odd_docs, rule).collect()}
    assert rows == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 1) for i in range(1, 31)} | {(i, 100) for i in range(100, 120)}


def test_packing_is_gapless_and_whole(odd_docs):
    rows = packing.pack_documents(odd_docs, _tokenizer(packing.TOKENIZER_FILE), capacity=512).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))


def test_dominance_and_best_fit_use_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        count = {rng.randint(1, 50): rng.randint(1, 9) for _ in range(rng.randint(1, 20))}
        used: dict[int, int] = {}
        for times, content in packing.pack_lengths(count, 50):
            assert times > 0 and sum(w * n for w, n in content) <= 50
            for w, n in content:
                used[w] = used.get(w, 0) + times * n
        assert used == count


def test_pieces_spell_the_text_and_follow_the_merge_order():
    from sentencepiece import SentencePieceProcessor

    path = _tokenizer(pieces.VOCABULARY_FILE)
    coder, library = pieces.PieceVocabulary(path), SentencePieceProcessor(model_file=path)
    for text, ids in zip(TEXTS[1:], coder.encode(TEXTS[1:]), strict=True):
        found = np.frombuffer(ids, "<i4").tolist()
        assert coder.decode(pa.array([None, found, []], pa.list_(pa.int32()))) == ["", text, ""]
        if "▁" not in text:  # the library takes this sign for a space
            assert found == library.encode(text)


def test_pieces_of_words_made_of_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path, rng = _tokenizer(pieces.VOCABULARY_FILE), random.Random(12)
    coder, library = pieces.PieceVocabulary(path), SentencePieceProcessor(model_file=path)
    parts = [p.strip() for p in sorted(coder.pieces) if p.strip() and "▁" not in p]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(3000)]  # made up
    texts += [letter * n for letter in "aelos=-0" for n in range(1, 40)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text), text


def test_shards_only_lose_rows_to_a_new_shard(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "CAST(NULL AS STRING) AS text")
    rows = sharding.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    sizes = [sum(r.shard == s for r in rows) for s in range(3)]
    assert sizes[2] > 1.7 * max(sizes[:2])
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(3) for i in range(sizes[s])]


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "no scheme", "http://A.example.org/es/1?x=1", "https://b.com/de/2", "http://c.com/fr/1", "http://d.net/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert found[0] == found[1] == ("", "", None)
    assert found[2] == ("a.example.org", "/es/1", "example.org/es/")
    assert (found[3][2], found[4][2], found[5][2]) == ("com/de/", "com/fr/", None)
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_every_ruled_url_counts_towards_the_endings(spark):
    # made up: one ending is blocked, another allowed, and the trees see only a few of the URLs
    urls = [f"http://a{i}.com/{'de' if i % 2 else 'fr'}/{i}.{'exe' if i % 2 else 'txt'}" for i in range(400)]
    urls += [None, *(f"http://b{i}.net/x/{i}.{'exe' if i % 2 else 'txt'}" for i in range(40))]
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in enumerate(urls)], "page_id long, url string, ending string, label double")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, max_labelled=60).collect()}
    assert len(rows) == len(urls)
    assert [rows[i].verdict for i in range(401, 441)] == ["block" if (i - 401) % 2 else "allow" for i in range(401, 441)]


def test_automaton_probabilities_sum_to_one():
    words = {b"a": 6, b"b": 3, language_model.END: 2}
    total, distinct = 11, 3
    automaton = language_model.build_automaton(words, {(b"a", b"b"): 3, (b"a", b"a"): 2}, total, distinct)
    unseen = 10 ** language_model.smoothed(0, total, distinct)
    after_a = sum(10 ** (automaton.read([b"a", w])[0] - automaton.root[b"a"][0] - automaton.failure[0]) for w in words)
    assert after_a + unseen * 10 ** automaton.failure[automaton.root[b"a"][1]] == pytest.approx(1)


def test_scores_price_every_pair_whatever_the_automaton_holds(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(_WORDS, range(1, 11), k=30)) + f" once{i}" for i in range(40)]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, split = ({r.doc_id: r for r in language_model.score_documents(docs, s).collect()} for s in (1e-9, 0.05))
    words, pairs = Counter(), Counter()
    for i, text in enumerate(texts):
        if not whole[i].held_out:
            found = language_model.tokens(text)
            words.update(found)
            pairs.update(zip([language_model.END, *found], found))
    automaton = language_model.build_automaton(words, pairs, words.total(), len(words))
    for i, text in enumerate(texts):
        score, _, unseen, *_ = automaton.read(language_model.tokens(text))
        score += len(unseen) * language_model.smoothed(0, words.total(), len(words))
        assert whole[i].score == pytest.approx(score)
        assert split[i].score == pytest.approx(score)
        assert split[i].base_score == pytest.approx(whole[i].base_score)
        assert split[i].n_known == whole[i].n_known == whole[i].n_tokens - len(unseen)


def test_only_aligned_long_blocks_leave_the_later_document(spark):
    shared = "these ten words stand in both of the two documents"
    docs = [(1, f"first\n{shared}\nend"), (2, f"second\n{shared}\nend\nlast"), (3, None), (4, "")]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: docs[0][1], 2: "second\nlast", 3: None, 4: ""}


def test_a_passage_leaves_later_copies_though_its_lines_are_older(spark):
    a, b = "eight short words that stand in this line", "eight other words that stand in that line"
    texts = [f"{a}\none", f"{b}\ntwo", f"three\n{a}\n{b}", f"four\n{a}\n{b}\nend"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in rows.collect()} == {**dict(enumerate(texts)), 3: "four\nend"}


def test_blank_lines_are_no_passage(spark):
    texts = [f"{name} begins{12 * chr(10)} \t\n{name} ends" for name in ("one", "two")]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in rows.collect()} == {i: (t, 0) for i, t in enumerate(texts)}


def test_a_repeated_passage_is_aligned():
    p, x, q, r, s, t = range(6)
    assert line_dedup.common_blocks([p, x, q], [r, x, s, x, t], [12] * 5, 10) == [(1, 2)]
    assert line_dedup.common_blocks([r, x, s, x, t], [p, x, q], [12] * 3, 10) == [(1, 2)]


def test_longest_run_matches_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices(range(3), k=rng.randrange(12)) for _ in range(2))
        words = [rng.randint(1, 9) for _ in b]
        i, j, n = line_dedup._longest_run(a, b, words)
        runs = [(u, v) for v in range(len(b) + 1) for u in range(v) if any(a[k : k + v - u] == b[u:v] for k in range(len(a)))]
        assert a[i : i + n] == b[j : j + n]
        assert sum(words[j : j + n]) == max((sum(words[u:v]) for u, v in runs), default=0)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16)) + 0.0
    x[100:200] = x[:100] + 0.05 * rng.normal(size=(100, 16))
    x[200:220] = x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, x[0].tolist(), None)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r.vec_id: r.n_links for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    expected = near.sum(axis=1) - 1
    assert all(links[i] == 0 for i in range(300, 304))
    assert all(links[i] <= expected[i] for i in range(300))
    assert sum(links.values()) >= 0.95 * expected.sum()


def test_very_large_and_very_small_vectors_are_linked(spark):
    vectors = [[1e200, 2e200], [2e200, 4e200], [1e-200, 2e-200], [3.0, 6.0], [-1e200, 1e200], [5e-324, 0.0]]
    rows = [(i, v, "a") for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        **{i: (3, 0) for i in range(4)}, 4: (0, 4), 5: (0, 5)
    }


def test_copies_of_one_text_do_not_fill_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_DOCUMENTS", 3)
    seen = []
    monkeypatch.setattr(language_id, "train", lambda words, languages: seen.extend(words))
    texts = ["copy"] * 50 + ["first", "second"]
    language_id.fit_languages(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    assert seen == [("copy", 0), ("first", 0), ("second", 0)]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = language_id.identify_languages(docs).where("held_out").join(docs, "doc_id")
    right, n = labels.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert n and right / n > 0.95


def test_each_stage_keeps_the_columns_and_drops_what_it_should(spark, odd_docs):
    kept = odd_docs
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6, 8, 10, 11}


def test_unlabelled_documents_and_those_without_an_id_stay(spark, odd_docs):
    kept = odd_docs.union(spark.createDataFrame([(None, "no id", *ODD[0][2:]), (None, "One  two", *ODD[0][2:])], SCHEMA))
    found = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == odd_docs.columns
        found.append(sorted((r.doc_id or 0, r.text[:8]) for r in kept.collect()))
    assert [i for i, _ in found[0]] == [0, 0, 4, 5, 6, 7, 8, 9, 10, 11]
    assert [i for i, _ in found[1]] == [0, 4, 5, 6, 8, 9, 10, 11]
    assert found[2][0] == (0, "no id")


def test_a_letter_beside_a_raised_digit_has_a_language():
    labeller = language_id.DocumentLabeller(language_id.ByteGRU(2), ["de", "en"])
    languages, _ = labeller.label(["m²", "²"])
    assert languages[0] in ("de", "en")
    assert languages[1] == language_id.UNKNOWN
