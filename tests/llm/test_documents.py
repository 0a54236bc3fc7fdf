"""Corpus operators against brute force, on small made-up documents with odd rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from vitalwatch.llm.decontamination import RADIUS, _fingerprints, benchmark_passages, resembled_items, without_benchmark
from vitalwatch.llm.near_duplicates import _meetings, near_duplicates, one_of_each_group
from vitalwatch.llm.quality import judge_quality, text_statistics
from vitalwatch.llm.repeated_passages import repeated_passages
from vitalwatch.llm.words import word_slices

SCHEMA = "doc_id long, text string, kept string, component_id string, version string, n long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts):
    """Texts with ids in order, beside columns whose names the operators use themselves."""
    rows = [(k, t, "x", "y", "z", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random texts, edited copies, exact copies, shared passages, and empty, blank, short and long ones."""
    draw = random.Random(5)
    lexicon = [f"w{k}" for k in range(400)] + ["É", "İx", "Abc"]
    make = lambda n: draw.choices(lexicon, k=n)
    base = [make(draw.randint(20, 200)) for _ in range(25)]
    passage, out = make(60), [" ".join(b) for b in base]
    for b in base[:12]:
        for _ in range(4):
            copy = list(b)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(lexicon)
            out.append("  ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy))
    out += [" ".join(make(30) + passage[draw.randint(0, 9) :] + make(20)) for _ in range(5)]
    return [*out, None, "", " \t\n", "one", "one", "one two", " ".join(make(6000)), "a b " * 40]


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text):
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    smallest = list(range(len(sets)))
    for _ in sets:  # long enough for every label to arrive
        for a, b in combinations(range(len(sets)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts), words=2).collect()}
    assert [found[k].component_id for k in range(len(texts))] == smallest
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_an_outsider_among_many_copies_costs_little(spark):
    placed = spark.range(6001).selectExpr("1L as bucket", "id as b", "if(id = 5, 5L, 0L) as component", "6001L as n", "struct(6000L as size, 0L as component) as largest")
    met = _meetings(placed)
    assert met.count() <= 6001 + 6 and met.groupBy("one", "two").count().where("count > 1200").count() == 0


def test_groups_within_a_crowded_bucket(spark):
    # Two stories told in many ways, and a third close to both: texts of the same beginning share buckets.
    draw, same = random.Random(6), [f"s{k}" for k in range(300)]
    texts = [" ".join(same + [f"{name}{k}" for k in range(60)] + [f"x{draw.random()}" for _ in range(n)]) for name in "ab" for n in range(12)]
    sets = [set(zip(words(t), words(t)[1:], strict=False)) for t in texts]
    alike = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b])}
    found = [r.component_id for r in near_duplicates(table(spark, texts), words=2, percent=70).orderBy("doc_id").collect()]
    assert all(found[a] == found[b] for a, b in alike)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(3, text), (1, text), (1, text), (2, "other words entirely here now"), (None, text), (None, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 2]


def test_different_texts_of_one_id_stay(spark):
    story, other = (" ".join(f"{w}{k}" for k in range(40)) for w in "ab")
    rows = [(1, story), (1, other), (1, other), (1, None), (2, other), (3, story), (3, "short text of its own"), (4, "one more text")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", story, other, "short text of its own", "one more text"])


def test_words_with_similar_hashes_end_a_passage(spark):
    names = [f"w{k}" for k in range(3000)]
    part = next(word_slices(pa.array([" ".join(names)])))
    seen, alike = {}, None
    for name, code in zip(names, (part.hashes() >> np.uint64(49)).tolist(), strict=True):
        alike = alike or (code in seen and (seen[code], name))
        seen[code] = name
    shared = " ".join(f"s{k}" for k in range(49))
    docs = [(k, f"{shared} {word} end{k}") for k, word in enumerate(alike)]
    assert repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).count() == 0


def test_repeated_passages_match_brute_force(spark, texts):
    every = [words(t) for t in texts]
    seen = Counter(tuple(w[k : k + 50]) for w in every for k in range(len(w) - 49))
    covered = {(d, p) for d, w in enumerate(every) for k in range(len(w) - 49) if seen[tuple(w[k : k + 50])] > 1 for p in range(k, k + 50)}
    found = repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, p) for r in found for p in range(r.start_word, r.end_word)} == covered


def test_benchmark_passages_match_brute_force(spark, texts):
    items = [" ".join(words(texts[k])[5:45]) for k in range(10)] + ["too short", None, texts[3]]
    runs = lambda t: [tuple(w) for w in zip(*[words((t or "").lower())[k:] for k in range(5)], strict=False)]
    wanted = {}
    for d, text in enumerate(texts):
        own = runs(text)
        for i, item in enumerate(items):
            other = runs(item)
            starts = {a - b for a, x in enumerate(own) for b, y in enumerate(other) if x == y}
            for s in starts:
                one, two = Counter(own[max(s, 0) : s + len(other)]), Counter(other)
                similarity = (one & two).total() / (one | two).total()
                if similarity >= 0.8:
                    wanted[d, i] = max(similarity, wanted.get((d, i), 0))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(table(spark, texts), bench).collect()}
    assert found == pytest.approx(wanted)
    clean = without_benchmark(table(spark, texts), bench)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in wanted}


def test_blocks_find_every_item_within_the_radius(spark):
    draw, signed = random.Random(7), lambda x: x - (x >> 63 << 64)
    items = [(k, 20 + k % 2, draw.getrandbits(64)) for k in range(20)]
    windows = []
    for _, length, item in items:
        for bits in (0, 3, RADIUS - 1, RADIUS, RADIUS, RADIUS, RADIUS + 1):
            windows.append((len(windows), length, item ^ sum(1 << b for b in draw.sample(range(64), bits))))
    wanted = {(w, i) for w, n, x in windows for i, m, y in items if n == m and (x ^ y).bit_count() <= RADIUS}
    rows = [spark.createDataFrame([(k, n, signed(x)) for k, n, x in side], f"{name} long, length int, fingerprint long") for name, side in (("window", windows), ("item", items))]
    found = [(r.window, r.item) for r in resembled_items(*rows).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_fingerprints_of_very_long_items(spark):
    hashes = spark.range(70_000).selectExpr("1 as item", "if(id % 3 = 0, 5L, -2L) as h")
    assert _fingerprints(hashes, ["item"]).first().fingerprint == -2


def test_text_statistics_match_brute_force(spark, texts):
    for r in text_statistics(table(spark, [*texts, "# a|b\n# a|b\n\n \n", "é\u00a0x <b>"])).collect():
        text = [*texts, "# a|b\n# a|b\n\n \n", "é\u00a0x <b>"][r.doc_id] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        times = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {p for k in range(len(w) - 4) if times[tuple(w[k : k + 5])] > 1 for p in range(k, k + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))


def test_rules_are_learned_from_labels(spark):
    good = ["w%d x y z some plain words in a row %d" % (k, k) for k in range(120)]
    junk = ["w%d # # # | | some $ plain # words %d" % (k, k) for k in range(60)]
    docs = table(spark, good + junk)
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(0, 180, 2)] + [(1, None)], "doc_id long, quality int")
    found = judge_quality(docs, labels).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(120))


@pytest.mark.parametrize("operator", [near_duplicates, one_of_each_group, repeated_passages, text_statistics])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0
    assert benchmark_passages(table(spark, []), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_no_documents_are_judged_by_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(table(spark, []), labels).count() == 0
    plain = " ".join(f"word{k}" for k in range(20))
    assert sorted(r.kept for r in judge_quality(table(spark, [plain, None, ""]), labels).collect()) == [False, False, True]
