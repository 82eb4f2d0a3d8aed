"""Plain-Python versions of the dump rules, written independently of the Spark code,
for brute-force comparison on small tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

LAYOUT = {
    "title.basics": (["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                      "endYear", "runtimeMinutes", "genres"],
                     {"tconst", "isAdult"}, {"isAdult", "startYear", "endYear", "runtimeMinutes"}, set(),
                     {"genres"}),
    "title.ratings": (["tconst", "averageRating", "numVotes"], {"tconst", "averageRating", "numVotes"},
                      {"numVotes"}, {"averageRating"}, set()),
    "title.crew": (["tconst", "directors", "writers"], {"tconst"}, set(), set(), {"directors", "writers"}),
    "name.basics": (["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
                    {"nconst"}, {"birthYear", "deathYear"}, set(), {"primaryProfession", "knownForTitles"}),
}

_FLOAT = re.compile(r"[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?[\x00-\x20]*")


def java_split(s: str, sep: str) -> list[str]:
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def kind_of(file_name: str) -> str:
    m = re.fullmatch(r"(.*)\.[0-9]+\.tsv", file_name)
    return m.group(1) if m else ""


def number_of(file_name: str) -> int:
    return int(re.search(r"\.([0-9]+)\.tsv$", file_name).group(1))


def int_ok(f: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", f) is not None and -2**31 <= int(f) < 2**31


def float_ok(f: str) -> bool:
    return _FLOAT.fullmatch(f) is not None


def parse_float(f: str) -> float:
    import numpy as np
    body = f.strip("".join(chr(i) for i in range(33))).rstrip("fFdD")
    return float(np.float32(body))


def label(kind: str, line: str):
    if kind not in LAYOUT:
        return "field_count"
    cols, required, ints, floats, _ = LAYOUT[kind]
    fields = java_split(line, "\t")
    if len(fields) != len(cols):
        return "field_count"
    vals = dict(zip(cols, fields))
    if any(vals[c] == "\\N" for c in required):
        return "missing_required"
    for c in ints:
        if vals[c] != "\\N" and not int_ok(vals[c]):
            return "bad_number"
    for c in floats:
        if vals[c] != "\\N" and not float_ok(vals[c]):
            return "bad_number"
    return None


def typed(kind: str, line: str) -> tuple:
    cols, _, ints, floats, lists = LAYOUT[kind]
    out = []
    for c, f in zip(cols, java_split(line, "\t")):
        if f == "\\N":
            out.append(None)
        elif c in ints:
            out.append(int(f))
        elif c in floats:
            out.append(parse_float(f))
        elif c in lists:
            out.append(tuple(java_split(f, ",")))
        else:
            out.append(f)
    return tuple(out)


def read_lines(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def file_status(lines: list[dict]) -> dict[str, dict]:
    files: dict[str, dict] = {}
    for r in lines:
        st = files.setdefault(r["file_name"], {"kind": kind_of(r["file_name"]), "line_count": 0,
                                                "invalid_lines": 0, "first_invalid_line_no": None})
        st["line_count"] += 1
        if label(st["kind"], r["line"]) is not None:
            st["invalid_lines"] += 1
            if st["first_invalid_line_no"] is None or r["line_no"] < st["first_invalid_line_no"]:
                st["first_invalid_line_no"] = r["line_no"]
    for st in files.values():
        st["accepted"] = st["invalid_lines"] == 0
    return files


def loaded(lines: list[dict], kind: str) -> list[tuple]:
    status = file_status(lines)
    return [(r["file_name"], r["line_no"], *typed(kind, r["line"])) for r in lines
            if status[r["file_name"]]["kind"] == kind and status[r["file_name"]]["accepted"]]
