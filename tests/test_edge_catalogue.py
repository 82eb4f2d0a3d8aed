"""The core analyses on a small made-up catalogue whose results were worked out by hand.

It holds titles on both sides of every year, rating and vote limit, ties, namesakes,
unnamed people, null and repeated values, and ids without a record.
"""

from __future__ import annotations

import numpy as np
import pytest

from marquee.plans import analyses
from marquee.schemas import DUMP_LINES, LAYOUTS
from marquee.sources.loaders import DumpLoader

# Invented for the test; a bar stands for a tab.
LINES = {
    "title.basics": r"""
t01|movie|Alder|Alder|0|1990|\N|100|Drama,Comedy
t02|movie|Birch|Birch|0|1999|\N|121|Drama,War
t03|movie|\N|\N|0|1900|\N|\N|Drama
t04|movie|Cedar|Cedar|0|1909|\N|10|Drama
t05|movie|Dogwood|Dogwood|0|1899|\N|5|Short
t06|tvMovie|Elm|Elm|0|1995|\N|90|Comedy,Comedy
t07|movie|"Fir|"Fir|1|2018|\N|80|\N
t08|movie|Alder|Aune|0|2010|\N|\N|Action
t09|movie|Hazel|Hazel|0|2019|\N|95|Action,
t10|movie|Ivy||0|2021|\N|\N|\N
t11|movie|Juniper|Juniper|0|2022|\N|\N|\N
t12|movie|Kapok|Kapok|0|\N|\N|\N|Drama
t13|\N|Larch|Larch|0|1995|1997|\N|Drama
t14|movie|Maple|Maple|0|1989|\N|\N|Drama
t15|movie|Nutmeg|Nutmeg|0|2000|\N|\N|Drama
t16|movie|Oak|Oak|0|2009|\N|\N|Drama
t17|movie|Pine|Pine|0|1950|\N|\N|Drama
t18|movie|\N|\N|0|2005|\N|\N|\N
t19|movie|Quince|Quince|0|1994|\N|\N|Comedy
""",
    "title.ratings": """
t01|7.5|500000
t02|7.5|499999
t03|6.0|5
t04|6.0|9
t05|9.9|900000
t06|9.9|900000
t07|8.0|600000
t08|8.0|600000
t09|8.0|600000
t12|9.9|900000
t13|9.9|900000
t14|8.0|600000
t15|7.4|600000
t18|9.0|700000
t19|7.6|5
t99|9.9|900000
""",
    "title.crew": r"""
t01|\N|\N
t07|n6,n7,n9|\N
t08|n1|n1,n2,n8
t09|n1|n3,n4
t10|\N|n5,n6,n9
t11|n7|n7
t16|n7|\N
t99|n7|\N
""",
    "name.basics": r"""
n1|Ada Ash|1970|\N|director,writer|t08,t09
n2|Sam Reed|\N|\N|writer|t08
n3|Sam Reed|1980|\N|writer|\N
n4|\N|\N|\N|\N|\N
n5|\N|\N|\N|\N|\N
n6|Kit Vale|1950|2020|director|t07
n7|Lee Moss|1965|\N|director|t07,t11
n8|Ada Ash|1991|\N|writer|t08
""",
}


def _catalogue(spark, more_ratings=""):
    lines = [(f"{kind}.1.tsv", no, text.replace("|", "\t"))
             for kind, block in LINES.items()
             for no, text in enumerate((block.strip() + (more_ratings if kind == "title.ratings" else "")).split("\n"), 1)]
    loader = DumpLoader(spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], DUMP_LINES))
    return {LAYOUTS[kind].table: loader.table(kind) for kind in LINES}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_worked_out_by_hand(spark):
    t = _catalogue(spark)
    comedy = float(np.float32(93.333336))
    assert _rows(analyses.genre_runtime_stats(t["title_basics"])) == [
        ("Action", 95.0, 95, 95), ("Comedy", comedy, 90, 100), ("Drama", 77.0, 10, 121), ("Short", 5.0, 5, 5),
        ("War", 121.0, 121, 121)]
    assert sorted(_rows(analyses.acclaimed_movies(t["title_basics"], t["title_ratings"]))) == [
        ("",), ('"Fir',), ("Alder",), ("Alder",)]
    assert _rows(analyses.top_movie_by_decade_genre(t["title_basics"], t["title_ratings"])) == [
        (0, "Drama", ""), (8, "Drama", "Maple"), (9, "Comedy", "Quince"), (9, "Drama", "Alder"), (9, "War", "Birch")]
    assert _rows(analyses.prolific_crew(t["title_basics"], t["name_basics"], t["title_crew"])) == [
        ("", 2), ("Ada Ash", 2), ("Kit Vale", 2), ("Sam Reed", 2)]


def test_repeated_ratings_multiply_titles(spark):
    t = _catalogue(spark, "\nt01|9.0|800000\nt01|1.0|800000")
    assert sorted(_rows(analyses.acclaimed_movies(t["title_basics"], t["title_ratings"]))) == [
        ("",), ('"Fir',), ("Alder",), ("Alder",), ("Alder",)]
    best = _rows(analyses.top_movie_by_decade_genre(t["title_basics"], t["title_ratings"]))
    assert (9, "Comedy", "Alder") in best
    once = _rows(analyses.acclaimed_movies_distinct(t["title_basics"], t["title_ratings"]))
    assert sorted(once) == [("",), ('"Fir',), ("Alder",), ("Alder",)]


@pytest.mark.parametrize("total", [2 ** 24 + 1, 2 ** 25 + 2, 2 ** 31 + 112])
def test_mean_divides_the_rounded_sum(spark, total):
    # Made-up runtimes of five titles; beyond 2^24 a rounded sum gives another mean than an exact one.
    want = np.float32(total) / np.float32(5)
    assert want != np.float32(total / 5)
    runtimes = [total // 5 + total % 5] + [total // 5] * 4
    titles = spark.createDataFrame([(r, ["Drama"]) for r in runtimes], "runtimeMinutes int, genres array<string>")
    assert analyses.genre_runtime_stats(titles).first().avg_runtime == float(want)
