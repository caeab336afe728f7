"""Texts that repeat themselves, however long, are tiled and scored as a plain comparison would, in time that grows with length."""

import random
import time

import numpy as np

from shredkit.llm import contamination, toxicity


def _tiled(item, text, least=contamination.SEED):
    """Greedy string tiling by trying every pair of places."""
    own, other = [False] * len(item), [False] * len(text)
    for size in range(min(len(item), len(text)), least - 1, -1):
        for a in range(len(item) - size + 1):
            for b in range(len(text) - size + 1):
                if item[a:a + size] == text[b:b + size] and not any(own[a:a + size]) and not any(other[b:b + size]):
                    own[a:a + size] = other[b:b + size] = [True] * size
    return sum(own) / len(item) if item else 0.0


def _hashes(letters):
    names = np.random.default_rng(1).integers(1, 1 << 63, 16, np.uint64)
    return names[np.array(letters, np.int64)]


def test_tiling_equals_plain_comparison():
    draw = random.Random(5)
    for _ in range(150):
        kinds = draw.choice([1, 2, 3, 9])
        item = [draw.randrange(kinds) for _ in range(draw.randrange(0, 26))]
        text = [draw.randrange(kinds) for _ in range(draw.randrange(0, 50))]
        if draw.random() < 0.5:
            text[10:10] = item[len(item) // 2:] + item[:len(item) // 2]
        assert contamination.covered(_hashes(item), _hashes(text)) == _tiled(item, text), (item, text)


def test_words_around_seeds_cover_as_much_as_the_whole_text():
    draw = random.Random(6)
    item = _hashes([draw.randrange(16) for _ in range(40)])
    text = np.concatenate([_hashes([draw.randrange(16) for _ in range(300)]), item[20:], _hashes([1, 2, 3]), item[:20]])
    seeds = contamination.grams.rolling(text, contamination.SEED)
    places = np.flatnonzero(np.isin(seeds, contamination.grams.rolling(item, contamination.SEED)))
    near = contamination._around(text, places)
    assert len(near) < 60
    assert contamination.covered(item, near) == contamination.covered(item, text) == 1.0


def test_long_repetitive_texts_take_seconds():
    start = time.time()
    assert contamination.covered(_hashes([1] * 200), _hashes([1] * 2_000_000)) == 1.0
    assert contamination.covered(_hashes([1] * 100 + [2] * 100), _hashes([1] * 2_000_000)) == 0.5
    model = toxicity.ToxicityModel({" trash": 3.0}, toxicity.HARMLESS)
    score = toxicity._severity("you trash trash can " * 100_000, toxicity._automaton(model))
    assert score > 0
    assert time.time() - start < 60


def test_matches_in_harmless_phrases_are_left_out():
    automaton = toxicity._automaton(toxicity.ToxicityModel({" trash": 3.0, " can": 1.0}, ["trash can", "a trash can lid"]))
    assert toxicity._severity("the trash can", automaton) == 0
    assert toxicity._severity("a trash can lid, a trash can", automaton) == 0
    assert toxicity._severity("trash can trash", automaton) > 0
    assert toxicity._severity("trash can can", automaton) > 0
