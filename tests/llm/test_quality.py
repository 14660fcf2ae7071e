"""Quality rules and the quality classifier."""

import codecs
import random
import re
from collections import Counter

import numpy as np
import pytest

from pairsim.llm.ngrams import LEAD, ORDER, count_grams, grams, smoothed, spelled, tally
from pairsim.llm.quality_classifier import document_quality, score_quality, train_quality_network
from pairsim.llm.quality_rules import judge_quality, keep_good_documents

WORDS = "the river walks under green stones while seven birds sing about trees and houses near this old town".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def slow_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture
def docs(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80), "en") for i in range(60)]
    rows += [(100, None, "en"), (101, "", None), (102, "ça va\n\nça va\n \nça va # *", "fr"), (103, "a b c " * 40, "en")]
    rows += [(104, " ".join(f"zq{rng.randint(0, 9)}xj%{i}" for i in range(90)), "en"), (105, "\x1c \x85 x\x0by", None)]
    rows += [rows[0], (None, prose(rng, 60), "en")]
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, bits int")


def test_rules_match_plain_counts(docs):
    texts = {(r.doc_id, *slow_counts(r.text)) for r in docs.collect()}
    judged = judge_quality(docs).collect()
    assert {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged} == texts
    assert len(judged) == docs.count()
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in judged)
    rejected = {r.doc_id for r in judged if not r.kept and not r.base_failed}
    assert rejected == {104}, "only the text unlike its language"
    left = keep_good_documents(docs)
    assert left.columns == docs.columns
    assert left.count() == 62
    assert judge_quality(docs.limit(0)).count() == 0


def test_many_copies_of_a_text_reject_neither_it_nor_others(spark):
    rng = random.Random(4)
    copied = prose(rng, 80)
    rows = [(i, prose(rng, 80), "en") for i in range(60)] + [(100 + i, copied, "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert judge_quality(docs).where("not kept").count() == 0


def test_texts_are_held_against_their_own_language(spark):
    rng = random.Random(5)
    # As regular as the first language, but with other letters.
    other = lambda n: codecs.encode(prose(rng, n), "rot13")
    rows = [(i, prose(rng, 200), "en") for i in range(60)] + [(100 + i, other(200), "de") for i in range(60)]
    rows += [(200, other(200), "en"), (201, prose(rng, 200), "de"), (202, f"{prose(rng, 150)} {other(8)} {prose(rng, 150)}", "en")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_repeated=100)
    assert {r.doc_id for r in judged.where("not kept").collect()} == {200, 201}


def test_ngrams_stay_inside_their_text():
    points, starts, sizes = grams([b"ab", b"", None, "Éa".encode(), b"x"])
    assert spelled(points, starts).tolist() == ["\n\n\na", "\n\nab", "\n\n\nÉ", "\n\nÉa", "\n\n\nx"]
    assert sizes.tolist() == [2, 0, 0, 2, 1]


def test_ngrams_are_counted_whatever_the_number_of_characters():
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x14000)]))
    for text in ("abcabcabc да", every + "abcabc"):
        want = Counter((LEAD + text)[i : i + ORDER] for i in range(len(text)))
        found, counts = tally([text.encode()])
        assert dict(zip(found.tolist(), counts.tolist())) == want


def plain_chances(text):
    """The smoothed chance of a character after others, by the formulas for a single n-gram."""
    levels = [Counter((LEAD + text)[i : i + ORDER] for i in range(len(text)))]
    while len(levels) < ORDER:
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    levels = {ORDER - i: level for i, level in enumerate(levels)}

    def discount(level, n):
        have = [max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4)]
        k, y = min(n, 3), have[0] / (have[0] + 2 * have[1])
        return min(k, max(0.1, k - (k + 1) * y * have[k] / have[k - 1]))

    def chance(before, last):
        level = levels[len(before) + 1]
        shorter = chance(before[1:], last) if before else 1 / len(level)
        alike = [n for gram, n in level.items() if gram[:-1] == before]
        if not alike:
            return shorter
        n, freed = level[before + last], sum(discount(level, n) for n in alike)
        return (n - (discount(level, n) if n else 0) + freed * shorter) / sum(alike)

    return levels, chance


def test_probabilities_sum_to_one(spark):
    text = prose(random.Random(1), 300) + " не видно ни зги"
    levels, chance = plain_chances(text)
    for before in {gram[:-1] for gram in levels[ORDER]}:
        assert np.isclose(sum(chance(before, last) for last in levels[1]), 1)
    rows = spark.createDataFrame([(bytearray(text.encode()), "en", 1)], "text binary, language string, text_hash long")
    got = {r.gram: r.chance for r in smoothed(count_grams(rows)).where("language = 'en'").collect()}
    assert got.keys() == levels[ORDER].keys()
    assert all(np.isclose(got[gram], chance(gram[:-1], gram[-1])) for gram in got)


def test_random_letters_are_rejected_in_every_script(spark):
    rng = random.Random(6)
    for first, language in ((0x430, "ru"), (0x3B1, "el"), (0x4E00, "zh")):
        other = lambda n: prose(rng, n).translate({ord("a") + i: first + i for i in range(26)})
        # Made up for this test: words of the usual lengths with their letters in random order.
        text = other(200)
        letters = [c for c in text if c.isalpha()]
        rng.shuffle(letters)
        mixed = "".join(letters.pop() if c.isalpha() else c for c in text)
        docs = spark.createDataFrame([(i, other(200), language) for i in range(60)] + [(100, mixed, language)], "doc_id long, text string, lang string")
        judged = judge_quality(docs, least_words=10, most_repeated=100)
        assert [r.doc_id for r in judged.where("not kept").collect()] == [100]


def test_ngrams_beyond_memory_cost_the_same(docs):
    judged = lambda **bounds: sorted((str(r.doc_id), round(r.bits, 4), round(r.shape_bits, 4), r.kept) for r in judge_quality(docs, **bounds).collect())
    assert judged() == judged(held_grams=100) == judged(held_grams=0)


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(9)
    make = lambda good: prose(rng, 60) if good else " ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60))
    rows = [(make(i % 3 > 0), float(i % 3 > 0)) for i in range(900)]
    network = train_quality_network(spark.createDataFrame(rows[:600], "text string, label double"))
    table = [(i, text, label) for i, (text, label) in enumerate(rows[600:])] + [(900, None, None), (901, "", None), (901, "", None)]
    got = score_quality(spark.createDataFrame(table, "doc_id long, text string, score double"), network).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(table) and all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == scores[901]
    assert np.mean([(scores[i] > 0.5) == (label > 0.5) for i, _, label in table[:300]]) > 0.97


def test_without_both_labels_the_score_is_their_share(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for rows, share in (([], 0.5), ([("good", 1.0)] * 8, 0.9)):
        network = train_quality_network(spark.createDataFrame(rows, "text string, label double"))
        assert score_quality(docs, network).first().score == pytest.approx(share)


def test_held_out_accuracy_on_the_tables(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = document_quality(spark, tables).collect()
    known = [r for r in rows if r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in known]) > 0.9
