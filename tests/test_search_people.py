"""Title search and people entered twice, against their DuckDB statements and brute force."""

from __future__ import annotations

import itertools

import pytest

from conftest import assert_same_rows, duck_rows, sf_dir
from marquee import jobs
from marquee.plans import people, search

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_search(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    assert_same_rows(jobs.title_search(spark, d).collect(), duck_rows(d, search.TITLE_SEARCH_SQL))


def test_search_ranks_rare_words_short_titles_and_votes(spark):
    rows = [("a", "The River", "River"), ("b", "the river", None), ("c", "Silent Night at the River", "x"), ("d", "Élan 3", "Élan 3"),
            ("e", None, "!?"), ("f", "The The the end", "x y")]
    basics = spark.createDataFrame(rows + rows[:1], "tconst string, primaryTitle string, originalTitle string")
    ratings = spark.createDataFrame([("b", 10), ("b", 99), ("a", 50)], "tconst string, numVotes int")
    index = search.title_index(basics)
    found = search.title_search(index, basics, ratings, ["RIVER the", "élan", "elan", "", "the"], k=3).collect()
    ranked = {}
    for r in sorted(found, key=lambda r: r.rank):
        ranked.setdefault(r.search, []).append(r.tconst)
    # "b" has as good a text as "a" for "the" and more votes, but "a" has a text that is only "River".
    assert ranked == {"RIVER the": ["b", "a", "c"], "élan": ["d"], "the": ["b", "a", "f"]}
    assert {r.title for r in found if r.tconst == "c"} == {"Silent Night at the River"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_misspelt_people(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    assert_same_rows(jobs.misspelt_people(spark, d).collect(), duck_rows(d, people.MISSPELT_PEOPLE_SQL))


def _one_edit(a: str, b: str) -> bool:
    letters = sorted(set(a + b))
    changed = {a[:i] + x + a[i + gone:] for i in range(len(a) + 1) for gone in (0, 1) for x in ["", *letters]}
    return b in changed | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}


def test_all_short_names_against_every_edit(spark):
    spellings = ["".join(n) for size in range(5) for n in itertools.product("abc", repeat=size)]
    names = spark.createDataFrame([(f"n{i:03}", n, ["t"]) for i, n in enumerate(spellings)],
                                  "nconst string, primaryName string, knownForTitles array<string>")
    crew = spark.createDataFrame([], "tconst string, directors array<string>, writers array<string>")
    want = {(f"n{i:03}", f"n{j:03}", 1, 1) for i, a in enumerate(spellings) for j, b in enumerate(spellings)
            if 0 < i < j and _one_edit(a, b)}
    found = [tuple(r) for r in people.misspelt_people(names, crew).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_people_need_a_title_in_common(spark):
    rows = [("a", " Ann  LEE ", ["t1", "t1", None, ""]), ("b", "ann lee", None), ("c", "Ann Lee", ["t3", ""]), ("d", None, ["t1"])]
    names = spark.createDataFrame(rows, "nconst string, primaryName string, knownForTitles array<string>")
    crew = spark.createDataFrame([("t1", ["b", "b"], ["a"]), ("t1", ["b", "b"], ["a"]), ("t2", ["a"], ["b", None])],
                                 "tconst string, directors array<string>, writers array<string>")
    assert [tuple(r) for r in people.misspelt_people(names, crew).collect()] == [("a", "b", 0, 2)]


def test_names_are_compared_alike_in_small_and_crowded_titles(spark):
    spellings = ["".join(n) for size in range(4) for n in itertools.product("abé", repeat=size)]
    names = spark.createDataFrame([(f"n{i:03}", n, ["t", "u"]) for i, n in enumerate(spellings)],
                                  "nconst string, primaryName string, knownForTitles array<string>")
    crew = spark.createDataFrame([], "tconst string, directors array<string>, writers array<string>")
    want = {(f"n{i:03}", f"n{j:03}", 1, 2) for i, a in enumerate(spellings) for j, b in enumerate(spellings)
            if 0 < i < j and _one_edit(a, b)}
    for crowd in (len(spellings), 5):
        found = [tuple(r) for r in people.misspelt_people(names, crew, crowd=crowd).collect()]
        assert len(found) == len(set(found)) and set(found) == want
