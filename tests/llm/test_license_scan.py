"""License notices against a plain search for near words. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from chanlake.llm.license_scan import NOTICES, SHORT_NOTICES, Matcher, find_notices, scan

MATCHERS = [Matcher(n) for n in NOTICES]


def distance(a: str, b: str) -> int:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_words(text: str) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def places(words: list[str], phrase: str) -> list[int]:
    size = len(phrase.split())
    return [i for i in range(len(words)) if " ".join(words[i : i + size]) == phrase]


def damaged(phrase: str, r: random.Random, edits: int) -> str:
    for _ in range(edits):
        at = r.randrange(len(phrase))
        phrase = phrase[:at] + r.choice(["", "q", phrase[at] + "z"]) + phrase[at + 1 :]
    return phrase


def test_matches_plain_search():
    r = random.Random(5)
    near = 0
    for _ in range(60):
        parts = []
        for _ in range(r.randrange(1, 7)):
            notice = r.choice(NOTICES)
            parts += [r.choice(["the", "license", "é水", "Version 2.0,", "under"]), damaged(notice.words, r, r.choice([0, 0, 1, 2, 3]))]
        text = r.choice([" ", ", "]).join(parts)
        words = plain_words(text)
        count, found = scan(text, MATCHERS)
        assert count == len(words)
        for notice in NOTICES:
            mine = [f for f in found if f["words"] == notice.words]
            assert [f["first_word"] for f in mine if f["edits"] == 0] == places(words, notice.words)
            spans = []
            for f in mine:
                here = plain_words(text[f["start"] : f["end"]])
                assert words[f["first_word"] : f["first_word"] + len(here)] == here
                assert distance(" ".join(here), notice.words) <= f["edits"] <= notice.edits
                assert set(notice.fixed) <= set(here)
                spans.append((f["first_word"], f["first_word"] + len(here)))
            if notice.fixed or len(notice.words) > 60:
                continue  # the longest takes the plain search minutes
            size = len(notice.words.split())
            for i in range(len(words)):
                for n in range(max(size - notice.edits, 1), min(size + notice.edits, len(words) - i) + 1):
                    here = " ".join(words[i : i + n])
                    if abs(len(here) - len(notice.words)) <= notice.edits and distance(here, notice.words) <= notice.edits:
                        assert any(a < i + n and i < b for a, b in spans), (text, notice)
                        near += 1
    assert near > 30


def test_neighbours_and_fixed_words():
    labels = lambda text: [(f["label"], f["edits"]) for f in scan(text, MATCHERS)[1]]
    assert labels("under the MIT license under the MIT licence") == [("mit", 0), ("mit", 1)]
    assert labels("undr the MIT license under the MIT license undr the mit license") == [("mit", 1), ("mit", 0), ("mit", 1)]
    assert labels("Apache License, Version 1.1; Apache Licence, Version 2.0") == [("apache-2", 1)]
    assert labels("GNU General Public License, version 3. CC BY-NC 4.0. CC BY-ND") == [("gpl-3", 0), ("cc-by-nc", 0)]
    assert labels("under the MITE license and cc by") == []


def test_odd_rows(spark):
    long = "word, " * 200_000 + "(under the MIT-license)"
    rows = [(1, None, "x"), (2, "", "x"), (3, "CC BY-NC", None), (3, "CC BY-NC", None), (None, long, "x"), (5, "\t\n ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    out = find_notices(docs, SHORT_NOTICES)
    assert out.columns == ["doc_id", "text", "n_words", "notices"]
    got = sorted((str(r["doc_id"]), r["n_words"], [(f["label"], f["start"], f["end"]) for f in r["notices"]]) for r in out.collect())
    cc = ("3", 3, [("cc-by-nc", 0, 8)])
    assert got == [("1", 0, []), ("2", 0, []), cc, cc, ("5", 0, []), ("None", 200_004, [("mit", 1_200_001, 1_200_022)])]
    assert find_notices(docs.limit(0)).count() == 0
