"""Finding movies that a catalogue lists twice.  The titles are made up."""

import random

import pytest

from reelrank.operators import duplicates

SCHEMA = "movieId long, title string, genres string, releaseYear int"


def test_misspelt_copies_are_found_and_remakes_are_not(spark):
    chance, words = random.Random(5), "amber basalt cinder dune ember fjord glacier hollow inlet jetty kelp lagoon".split()
    rows, copies = [], {}
    for i in range(1, 200):
        title = f"{chance.choice(words)} {chance.choice(words)} {chance.randrange(10**6)}"
        rows.append((i, title, chance.choice(["War", "Crime", "Drama|War", None]), chance.randrange(1930, 2020)))
        if i % 8 == 0:
            at = chance.randrange(1, len(title) - 1)
            slip = chance.choice([title[:at] + title[at + 1 :], title[:at] + "x" + title[at:], title[:at] + "x" + title[at + 1 :], title[: at - 1] + title[at] + title[at - 1] + title[at + 1 :]])
            rows.append((1000 + i, slip.upper(), *rows[-1][2:]))
            copies[i, 1000 + i] = True
        elif i % 8 == 1:
            # A remake has the title, but neither year nor genres.
            rows.append((1000 + i, title, "Musical", 2021))
    rows += [(5000, None, None, None), (5001, "", None, 1950), (5002, "", None, 1950)]
    found = {(r.movieId, r.duplicateId): r.probability for r in duplicates.find_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == copies.keys() and all(0.5 <= p <= 1 for p in found.values())
    # Ids say nothing: other ids give the same pairs.
    renamed = [(7 * i, *rest) for i, *rest in rows]
    assert {(r.movieId, r.duplicateId) for r in duplicates.find_duplicates(spark.createDataFrame(renamed, SCHEMA)).collect()} == {(7 * a, 7 * b) for a, b in found}


def test_weights_separate_a_known_mixture():
    chance = {"a": 0.1, "b": 0.05}
    # 200 true pairs that agree nine times in ten on either field, and 800 that agree by chance.
    patterns = {(x, y): round(200 * (0.9 if x else 0.1) * (0.9 if y else 0.1) + 800 * (0.1 if x else 0.9) * (0.05 if y else 0.95)) for x in (0, 1) for y in (0, 1)}
    found = duplicates.learn_weights(patterns, chance)
    expected = lambda x, y: (t := 200 * (0.9 if x else 0.1) * (0.9 if y else 0.1)) / (t + 800 * (0.1 if x else 0.9) * (0.05 if y else 0.95))
    assert all(found[p] == pytest.approx(expected(*p), abs=0.05) for p in patterns)


def test_a_catalogue_without_movies(spark):
    assert duplicates.find_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
