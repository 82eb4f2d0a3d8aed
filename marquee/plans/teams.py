"""Teams: sets of people who were credited together on several titles.

A team is reported when nobody can join it without losing a title. So the titles of a team
determine it: it is everybody whom all these titles credit.

People are put in order by their number of titles, fewest first. Each title sends the people
after a person to that person, where the teams that begin with it are found. The most
credited people come last and have few people after them; equal lists are merged before
they are sent. So nobody receives much, however many titles credit them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.explode import credit_ids

ROWS_TOGETHER = 10_000


def shared_sets(lists: list[tuple[frozenset, int, int, int]], least: int) -> Iterator[tuple[set, int, int, int]]:
    """All sets that occur in ``least`` titles or more and can't grow without losing one.

    A list stands for some titles: its people, the number of titles and two marks, which
    combine by exclusive or. A set is built up by adding people in ascending order. One that
    takes in an earlier person by itself is skipped, as it is also built through that person.
    """
    waiting: list[tuple[list, str | None, set]] = [(lists, None, set())]
    while waiting:
        lists, added, before = waiting.pop()
        if added is not None:
            lists = [one for one in lists if added in one[0]]
        titles: Counter = Counter()
        total = mark = mark2 = 0
        for people, n, a, b in lists:
            total, mark, mark2 = total + n, mark ^ a, mark2 ^ b
            for person in people:
                titles[person] += n
        team = {person for person, n in titles.items() if n == total}
        if added is not None and any(person < added for person in team - before):
            continue
        if total >= least:
            yield team, total, mark, mark2
        waiting += [(lists, person, team) for person, n in titles.items()
                    if n >= least and person not in team and (added is None or person > added)]


def frequent_crews(crew: DataFrame, min_titles: int = 3, min_people: int = 3) -> DataFrame:
    """Teams of directors and writers who share at least ``min_titles`` titles: ``people, titles``.

    Roles don't matter, and null ids are nobody. Rows with the same tconst count as copies.
    """
    crews = crew.dropDuplicates(["tconst"]).select("tconst", credit_ids().alias("ids"))
    credits = crews.where(F.size("ids") >= min_people).select("tconst", F.explode("ids").alias("nconst"))
    busy = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_titles)
    ordered = (credits.join(busy, "nconst").groupBy("tconst")
               .agg(F.array_sort(F.collect_list(F.struct("n", "nconst")))["nconst"].alias("people")))
    begun = (ordered.select("tconst", "people", F.posexplode("people").alias("at", "first"))
             .where(F.size("people") - F.col("at") >= min_people)
             .select("tconst", "first", F.slice("people", F.col("at") + 2, F.size("people")).alias("others")))
    lists = begun.groupBy("first", "others").agg(
        F.count(F.lit(1)).alias("titles"), F.bit_xor(F.xxhash64("tconst")).alias("mark"),
        F.bit_xor(F.xxhash64("tconst", F.lit("second"))).alias("mark2"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["people", "titles", "mark", "mark2"]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for first, group in groupby(rows, key=itemgetter(0)):
            for team, *rest in shared_sets([(frozenset(others), *marks) for _, others, *marks in group], min_titles):
                if len(team) + 1 >= min_people:
                    found.append((sorted([first, *team]), *rest))
                if len(found) == ROWS_TOGETHER:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=names)
                    found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], names=names)

    found = (lists.repartition("first").sortWithinPartitions("first")
             .mapInArrow(find, "people array<string>, titles long, mark long, mark2 long"))
    # People before the first one may share all titles of a set; the whole team is then found with them.
    return (found.groupBy("titles", "mark", "mark2").agg(F.max_by("people", F.size("people")).alias("people"))
            .select("people", "titles"))
