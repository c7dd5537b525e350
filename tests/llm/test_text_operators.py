"""Corpus operators on texts against plain Python; all texts and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from feedlane.llm import decontaminate, minhash, packing, passages, personal, tagger, toxicity

SYLLABLES = "ba ce di fo gu ha le mi no pu ra se ti vo".split()


def prose(seed: int, n: int) -> str:
    """Random invented words in sentences of about ten."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]
    return " ".join(w + "." if i % 10 == 9 else w for i, w in enumerate(words))


def documents(spark, rows):
    """A table with the rows, a null text, an empty one, a repeated row and clashing column names."""
    rows = [*rows, (900, None), (901, ""), (902, prose(902, 30)), (902, prose(902, 30)), (None, prose(903, 25))]
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows],
                                 "doc_id long, text string, node string, size int, _text string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_patterns_equal_plain_regular_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(5)
    for _ in range(20000):
        text = "".join(rng.choices("a@@..11-+ (%5_é", k=rng.randint(0, 24)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text)
                          if personal.is_valid(k, m[0]))
        assert personal.pattern_spans(text) == expected, text


def test_tagger_gradients_match_differences():
    model, rng = tagger.Tagger(4), np.random.default_rng(0)
    x, y = rng.integers(0, tagger.CLASSES, (2, 7)), np.array([[0, 1, 2, 2, 0, 3, 4], [5, 6, 0, 0, 7, 8, 8]])

    def likelihood():
        e = model.emissions(x)
        step = model.p["step"] + tagger.allowed_transitions()
        own = np.take_along_axis(e, y[:, :, None], 2).sum((1, 2)) + step[y[:, :-1], y[:, 1:]].sum(1)
        return (own - tagger._logsumexp(model.marginals(e)[0][:, -1], 1)).mean()

    for name, gradient in model.gradients(x, y).items():
        at = (0, int(x[0, 2]), 3) if name == "wx" else (0,) * gradient.ndim
        model.p[name][at] += 1e-5
        up = likelihood()
        model.p[name][at] -= 2e-5
        assert (up - likelihood()) / 2e-5 == pytest.approx(gradient[at], abs=1e-6)
        model.p[name][at] += 1e-5


def test_personal_data_keeps_patterns_and_adds_bare_phones(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"{prose(i, 8)} +1 {number()} {prose(i + 1000, 8)}" + (f" mail ab.{i}@mail.example.com" if i % 2 else ""))
            for i in range(300)] + [(500, f"{prose(1, 20)} (312) 555-0142 {prose(2, 20)}")]
    found = {r.doc_id: r for r in personal.personal_data(documents(spark, rows)).collect()}
    text = dict(rows)
    for i in range(300):
        assert [tuple(s) for s in found[i].base] == personal.pattern_spans(text[i])
        assert set(found[i].base) <= set(found[i].spans)
    assert [text[500][s.start:s.end] for s in found[500].spans] == ["(312) 555-0142"]
    assert found[900].spans == found[901].spans == []
    assert personal.personal_data(empty(spark)).count() == 0


def test_candidates_are_reconciled_over_the_whole_document():
    short, whole, other, blocked = (5, 3, 9, 3.0), (2, 3, 12, 9.0), (12, 2, 20, 8.0), (30, 0, 40, 9.0)
    assert personal.reconciled([short, whole, other, blocked], [(39, 1, 50)]) == [(2, 3, 12), (12, 2, 20)]


def test_packing_places_every_token_once(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    docs = documents(spark, [(i, prose(i, 5 + i * 7 % 400)) for i in range(120)] + [(200, prose(7, 4000)), (201, "a<|endoftext|>b\x1cΣ É"), (202, "(don't) 'tis—. x. \"I'll,\" 3.5% e\u0301, (\u0301a) .a' ''s, a—, --")])
    got = packing.pack_documents(docs, source, capacity=512).toPandas()
    by_place = got.sort_values(["sequence_id", "offset"])
    assert (by_place.groupby("sequence_id").length.cumsum() - by_place.length == by_place.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 512
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 512) + 1
    expected = Counter()
    tokenizer = packing.WordIds(source).tokenizer
    for doc_id, text, *_ in docs.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            expected[(doc_id, piece, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))] += 1
    rows = got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)
    assert Counter((None if r[0] != r[0] else r[0], *r[1:]) for r in rows) == expected
    assert packing.pack_documents(empty(spark), source).count() == 0


def test_known_words_are_looked_up_not_searched():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordIds(f.read())

    class Ids(dict):
        def keys(self):
            raise AssertionError("all cached words are gone through for a few texts")

    encoder.ids = Ids()
    # Made-up texts; a name in capitals is no added token.
    texts = ["Plain WORDS, plain words", "A <|ENDOFTEXT|> b", "A <|endoftext|> B", "\u0130I\u0307 \u00c9E\u0301 \u03a3 DON'T 'LL", ""]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])]
        assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_underfull_sequences_of_all_groups_meet(spark):
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(5, 90, 600), np.full(90, 60), rng.integers(1, 101, 300)):
        rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
        got = packing.pack(spark.createDataFrame(rows, packing.PIECES), 100, 40).toPandas()
        assert sorted(got.doc_id) == list(range(len(lengths)))
        by_place = got.sort_values(["sequence_id", "offset"])
        assert (by_place.groupby("sequence_id").length.cumsum() - by_place.length == by_place.offset).all()
        assert got.groupby("sequence_id").length.sum().max() <= 100
        alone = len(packing.local_search(packing.best_fit(lengths, 100), lengths, 100))
        assert got.sequence_id.nunique() <= 1.02 * alone + 1


def test_two_items_are_found_in_a_whole_bin():
    rng = np.random.default_rng(0)
    for _ in range(2000):
        lengths = rng.integers(1, 40, rng.integers(2, 60))
        size, gap = int(rng.integers(2, 60)), int(rng.integers(1, 10))
        fit = [int(n + m) for i, n in enumerate(lengths) for m in lengths[i + 1:] if size - gap <= n + m < size]
        got = packing._exchange(list(range(len(lengths))), lengths, size, gap)
        if size > gap and not any(size - gap <= n < size for n in lengths):
            assert (int(lengths[got].sum()) if got else None) == min(fit, default=None)


def test_local_search_empties_a_bin():
    lengths = np.array([6, 3, 4, 5])
    assert len(packing.local_search([[0], [1, 2], [3]], lengths, 10)) == 2


def test_linking_compares_all_unlike_members_in_few_rounds(spark):
    from pyspark.sql import functions as F

    from feedlane.llm.linking import linked_groups
    rounds = []

    def none_alike(pairs):
        rounds.append(pairs.count())
        return pairs.filter("false")

    members = spark.range(300).selectExpr("1L AS bucket", "id AS node", "id AS mark")
    assert linked_groups(members, lambda x, y: F.lit(True), none_alike).count() == 0
    assert sum(rounds) == 300 * 299 // 2 and len(rounds) <= 3


def test_severity_rises_with_abuse_and_holds_on_unseen_texts(spark):
    bad = "grobbo snarfy klutzo blargh".split()  # invented insults
    def text(i):
        words = prose(i, 40).split()
        for k in range(i % 4 + 1 if i % 3 == 0 else 0):
            words[3 + 7 * k] = bad[(i // 3 + k) % 4]
        return " ".join(words)
    rows = [(i, text(i)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.graded_documents(documents(spark, rows), labels).collect()}
    held_out = [got[i].toxic == (i % 3 == 0) for i in range(400, 600)]
    assert np.mean(held_out) >= 0.97
    assert got[411].severity > got[408].severity  # four abusive words, one
    assert not got[900].toxic and not got[901].toxic
    none = toxicity.graded_documents(documents(spark, rows), labels.filter("toxic = 0"))
    assert none.filter("toxic").count() == 0


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    x = np.array([5, 9, 5, 9], np.uint64)
    signs = minhash.signatures(x, np.array([1.5, 0.7, 0.5, 2.0]), np.array([0, 0, 1, 1]), 2, 4096)
    assert (signs[0] == signs[1]).mean() == pytest.approx(1.2 / 3.5, abs=0.03)
    assert (signs > 0).all()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(i, prose(i, 80)) for i in range(30)]
    for i in range(60):  # copies with up to four other words
        words = prose(i % 5, 80).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(80)] = "other"
        rows.append((100 + i, " ".join(words)))
    docs = documents(spark, rows)
    sets = []
    for doc_id, text, *_ in docs.collect():
        words = re.findall(decontaminate.WORD, (text or "").lower())
        sets.append((doc_id, Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = (sets[a][1] & sets[b][1]).total()
            if common and common >= 0.8 * (sets[a][1].total() + sets[b][1].total() - common):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    names = {g: min((sets[i][0] for i, h in enumerate(group) if h == g and sets[i][0] is not None), default=None) for g in group}
    expected = Counter((sets[i][0], names[g]) for i, g in enumerate(group))
    got = minhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.group_id) for r in got) == expected
    assert minhash.near_duplicates(empty(spark)).count() == 0


def test_texts_that_only_resemble_each_other_are_told_apart_by_their_flags(spark, monkeypatch):
    """Sixty copies of a made-up text, each with other words changed: all pairs are near, none is near enough."""
    rng, rows, compared = random.Random(5), [], []
    for i in range(60):
        words = prose(1, 300).split()
        for at in rng.sample(range(300), 7):
            words[at] = f"other{i}"
        rows.append((i, " ".join(words)))
    compare = minhash.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(minhash, "similar_pairs", counted)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 60 and sum(compared) < 300


def test_repeated_passages_stay_once(spark):
    passage = prose(70, 60)
    docs = documents(spark, [(1, prose(1, 40) + " " + passage), (2, passage + " " + prose(2, 40)), (3, prose(3, 40))])
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert got[1].text == prose(1, 40) + " " + passage
    assert got[2].text.strip() == prose(2, 40) and got[2].n_removed == 6
    assert got[3].n_removed == got[902].n_removed == 0 and got[900].text is None
    assert passages.remove_repeats(empty(spark)).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    def sentence(seed, n):
        return prose(seed, n).replace(".", "") + "."

    for lengths in ([20, 18, 16, 9], [3, 30, 2, 2], [6, 5, 6], [25, 1]):
        passage = " ".join(sentence(200 + i, n) for i, n in enumerate(lengths))
        rows = [(1, f"{sentence(1, 15)} {passage} {sentence(2, 15)}"), (2, f"{sentence(3, 15)} {passage} {sentence(4, 15)}"), (3, passage)]
        got = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got[1].text == rows[0][1]
        assert got[2].text == f"{sentence(3, 15)} {sentence(4, 15)}" and got[2].n_removed == len(lengths)
        assert got[3].text == ""
    alone = [(i, f"{sentence(i, 15)} {sentence(300, 20)} {sentence(i + 10, 15)}") for i in (1, 2)]
    got = passages.remove_repeats(spark.createDataFrame(alone, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(alone)


def test_contamination_equals_brute_force(spark):
    items = [(1, prose(80, 30)), (2, prose(81, 4)), (3, prose(80, 30)), (4, None), (5, ""), (6, prose(82, 7))]
    docs = documents(spark, [(i, f"{prose(i, 30)} {items[k][1].upper() if i % 2 else items[k][1]} {prose(i + 50, 20)}") for i, k in enumerate([0, 1, 2, 5])]
                     + [(10, " ".join(prose(80, 30).split()[3:15])), (11, " ".join(prose(80, 30).split()[:9])), (12, prose(80, 30) * 30)])
    split = lambda t: re.findall(decontaminate.WORD, (t or "").lower())
    expected = Counter()
    for doc_id, text, *_ in docs.collect():
        words, hit, hits = split(text), set(), set()
        for item, benchmark in items:
            own = split(benchmark)
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        hits.add(str(item))
        digest = hashlib.sha256(",".join(sorted(hits)).encode()).hexdigest()
        expected[(doc_id, len(words), len(hit), len(hits), digest, bool(hit))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(tuple(r) for r in decontaminate.contamination(docs, table).collect()) == expected
    assert decontaminate.contamination(docs, table.limit(0)).filter("contaminated").count() == 0
