from __future__ import annotations

import random
import re
import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest
from builders import job, tables

from staffwise.operators.similar_names import similar_client_names
from staffwise.sources.tables import Tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def by_hand(stored: list[tuple], most: int) -> set[tuple]:
    """Compare every name with every other one."""
    jobs = defaultdict(set)
    for job_id, name in stored:
        jobs[re.sub("[ \t\r\n]+", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")].add(job_id)
    pairs = ((a, b, edits(a, b)) for a, b in combinations(sorted(jobs), 2))
    return {(a, b, n, len(jobs[a]), len(jobs[b])) for a, b, n in pairs if n <= most}


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_equals_comparing_all_names(spark, most):
    draw = random.Random(most)
    names = ["", "A", "é", "é", "ab", "Acme  Ltd", "acme\tltd ", "Acmé Ltd", "Amce Ltd", "x" * 31 + "ab", "x" * 31 + "ba", "y" * 40 + "1", "y" * 41]
    names += ["".join(draw.choices("ab c", k=draw.randint(0, 7))) for _ in range(60)]
    names += ["long name " * 4 + "".join(draw.choices("ab", k=6)) for _ in range(15)]
    stored = list(enumerate(names)) + [(0, "")]
    found = similar_client_names(tables(spark, jobs=[job(i, client=n) for i, n in stored]), max_edits=most).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == by_hand(stored, most)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stored_names(spark, root, folder):
    t = Tables.read(spark, f"{root}/{folder}")
    found = {tuple(r) for r in similar_client_names(t).collect()}
    assert found == by_hand([tuple(r) for r in t.jobs.select("job_id", "client_name").collect()], 2)
