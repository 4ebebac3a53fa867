"""Quality learned from good and unlabelled texts, on rows made up for the tests."""

import random

import numpy as np
import pytest

from tidewell.llm import quality

SCHEMA = "doc_id long, text string, lang string, measures string, trusted int"
WORDS = "the of and that with thing other when from was".split()


def made_up(n=900):
    rng, rows, labels = random.Random(4), [], []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "er", "ing"]) for _ in range(rng.randint(20, 90))]
        good = i % 4 > 0
        if good:
            text = " ".join(words).capitalize() + "."
        else:
            text = [" ".join(words).upper() + "!!", " ".join(w + "$$$" for w in words), f"{words[0]} " * 50][i % 3]
        rows.append((i, text, "en", "x", 1))
        if i % 3:
            labels.append((i, int(good), "x"))
    odd = [(n, None), (n + 1, ""), (n + 2, " \n "), (None, "the of"), (n + 3, "😀"), (n + 4, "word " * 100_000), (0, rows[0][1])]
    return rows + [(i, t, None, None, None) for i, t in odd], labels + [(None, 1, ""), (5, None, ""), (1, 1, "")]


@pytest.fixture(scope="module")
def frames(spark):
    rows, labels = made_up()
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache(), spark.createDataFrame(labels, "doc_id long, quality int, text string")


def test_held_out_texts_are_told_apart(frames):
    rows = quality.quality(*frames).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 900]
    right = sum(r.predicted == (r.doc_id % 4 > 0) for r in held)
    assert len(rows) == frames[0].count() and len(held) > 100 and right / len(held) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert len({r.score for r in rows if r.doc_id == 0}) == 1


def test_tables_without_trusted_texts_or_rows(frames, spark):
    docs, labels = frames
    assert {(r.score, r.predicted) for r in quality.quality(docs, labels.where("quality = 0")).collect()} == {(0.5, 1)}
    assert quality.quality(docs.limit(0), labels).collect() == []


def test_measures_do_not_depend_on_neighbours():
    texts, kinds = [t or "" for _, t, *_ in made_up(60)[0]], quality.character_kinds()
    together = quality.measure(texts, kinds)
    assert (together == np.vstack([quality.measure([t], kinds) for t in texts])).all()
    names = dict(zip(quality.MEASURES, quality.measure(["AB ab ab | 12!\nx\nx"], kinds)[0], strict=True))
    assert names["words"] == 7 and names["capitals"] == 2 / 8 and names["bars"] == 1 / 7 and names["repeated words"] == 2 / 7 and names["repeated lines"] == 1 / 3


def test_the_class_prior_is_the_share_of_good_texts():
    rng = np.random.default_rng(0)
    share = lambda scores: np.histogram(scores, quality.LEVELS, (0, 1))[0] / len(scores)
    good, bad = (lambda n: rng.beta(6, 3, n)), (lambda n: rng.beta(2, 9, n))
    trusted, everything = good(40_000), np.r_[good(70_000), bad(30_000)]
    assert quality.class_prior(share(trusted), share(everything), np.array([40_000, 100_000])) == pytest.approx(0.7, abs=0.03)
