"""Quality rules, personal data, licenses, toxicity and benchmark items against plain Python."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tessera.llm import decontaminate, licenses, private_data, quality, toxicity
from tests.helpers import data_root

# Made-up texts with odd cases: null, blank, control characters, ties, repeats and a very long one.
ODD = [None, "", " \t\n", "a", "a b", "a b c a b c", "x x x x x", "a b c\n\na b c\n a b c\n", "\x1c w\x0bv\x0c ", "é ü\xa0ö é ü\xa0ö é ü\xa0ö",
       "w1 w2 w3 " * 30000, " ".join(map(str, range(60))), "# * $ % & | < >"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if seen[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_plain_python(spark, tmp_path):
    sample = [r.text for r in spark.read.parquet(f"{data_root('odd')}/documents.parquet").limit(300).collect()]
    documents(spark, ODD + sample).write.parquet(f"{tmp_path}/documents.parquet")
    for r in quality.document_quality(spark, str(tmp_path)).collect():
        want = measured((ODD + sample)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.kept and r.base_failed)


def test_cascade_keeps_what_no_rule_rejects(spark):
    docs = documents(spark, ODD)
    assert [r.doc_id for r in quality.filter_documents(docs).collect()] == [11]
    assert quality.filter_documents(docs.limit(0)).count() == 0
    assert sorted(quality.order_rules(docs)) == sorted(quality.RULES)


# Made-up addresses and numbers, some malformed.
PRIVATE = ["mail a.b@c.example.com, or @x.yz and q@w q@w.e..r a@b.c@d.e", "ip 1.2.3.4 999.1.1.1 1.2.3.4.5 01.002.3.255 0000000001.1.1.1",
           "card 4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111-", "call +1 (555) 010-9999 or +12 or ++49 30 123456.",
           "1" * 50000, "a" * 50000 + "@", None, "", "٣٤@٥.com é@b.de"]


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    find = lambda p, ok=lambda s: True: [m.span() for m in re.finditer(p, text) if ok(m.group())]
    if len(text) > 10000:
        return []
    return ([("email", *s) for s in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
            + [("ip", *s) for s in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split(".")))]
            + [("card", *s) for s in find(r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and private_data.luhn(digits(s)))]
            + [("phone", *s) for s in find(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)])


def test_emails_in_long_texts():
    # Made-up text with many signs that begin no address; the search must not look at what stands far before each.
    text = " @a.b" * 400_000 + " x.y@a.b.c@d.e"
    begun = time.process_time()
    assert private_data.base_spans(text) == [("email", len(text) - 13, len(text) - 4)]
    assert time.process_time() - begun < 20
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice("a.@@ -_") for _ in range(rng.randrange(40)))
        assert [s[1:] for s in private_data.base_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_personal_data_spans(spark, tmp_path):
    documents(spark, PRIVATE).write.parquet(f"{tmp_path}/documents.parquet")
    for r in private_data.personal_data(spark, str(tmp_path)).collect():
        joined = ",".join(":".join(map(str, s)) for s in plain_spans(PRIVATE[r.doc_id] or ""))
        assert (r.spans, r.base_sha256) == (joined, hashlib.sha256(joined.encode()).hexdigest())


def test_words_that_reveal_a_value_are_hidden_everywhere(spark):
    # Made-up people: "zorbla" stands beside one address in six texts, "the" beside many.
    texts = [f"w{i} the zorbla writes from zor@b.example now x{i}" for i in range(6)] + [f"the note {i} of a{i}@b.example" for i in range(6)]
    texts += ["Zorbla, was here", "the end"]
    rows = {r.doc_id: r for r in private_data.sanitise(documents(spark, texts)).collect()}
    assert rows[12].clean_text == "[term], was here" and rows[13].clean_text == "the end"
    assert "zor" not in rows[0].clean_text and [s.kind for s in rows[0].spans][0] == "email"
    assert private_data.sanitise(documents(spark, texts).limit(0)).count() == 0


def test_copies_and_repeated_lines_do_not_shield_a_name(spark):
    # Made-up people: one text about "zorbla" has many copies; "Qi" always stands in the same line, with three values.
    copied = [f"w{i} zorbla writes from zor@b.example now x{i}" for i in range(6)]
    line = "Ask Qi at q@b.example or 10.1.2.3 or +1 555 010 9999"
    texts = [*copied, *copied[:1] * 60, *(f"Story {i} of many. {line}" for i in range(6)), "Zorbla, was here", "then qi left"]
    rows = {r.doc_id: r.clean_text for r in private_data.sanitise(documents(spark, texts)).collect()}
    assert "orbla" not in rows[72] and "qi" not in rows[73] and rows[73].endswith("left")


def test_notices_are_found_with_changes_and_repeats(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.", "released under the new MIT License " * 2, None, "",
             "the license under the version", "This work is licensed under the GNU Lesser General Public License, version 3."]
    got = [(r.doc_id, r.license) for r in licenses.find_notices(documents(spark, texts)).orderBy("doc_id", "first_word").collect()]
    assert got == [(0, "Apache-2.0"), (1, "MIT"), (1, "MIT"), (5, "LGPL-3.0")]


def test_other_versions_headers_and_whole_texts_are_told_apart():
    find = licenses.Notices(licenses.known_notices(), licenses.COVERAGE).find
    names = lambda text: [f[0] for f in find(text)]
    assert names("Released under the Zlib License.") == ["Zlib"]
    assert names("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert names("Released under the BSD 2-Clause License.") == ["BSD-2-Clause"]
    assert names("Released under the Unheard-of License.") == []  # made up
    for license, _, text in [*licenses.HEADERS, *((n, "", t) for n, _, t in licenses.known_notices() if len(t) > 700)]:
        assert names("# " + text.replace("\n", "\n# ")) == [license]


def test_alignment_rises_in_both_lists():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (list(map(str, rng.integers(0, 12, rng.integers(0, 15)))) for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
    assert licenses.align(list("abcd"), list("abcd")) == [(i, i) for i in range(4)]
    assert len(licenses.align(["a"] * 5000, ["a"] * 5000)) == 5000


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_one_error():
    terms = ["idiot", "clown", "clowns", "scum"]
    lexicon = toxicity.Lexicon({t: (False, 1.0) for t in terms} | {"worth": (True, 1.0)})
    rng = np.random.default_rng(5)
    for _ in range(3000):
        word = list(terms[rng.integers(4)])
        for _ in range(rng.integers(0, 3)):
            k = rng.integers(0, len(word) + 1)
            word[k:k + rng.integers(0, 2)] = list("idotclwnsum"[rng.integers(11)] * rng.integers(0, 2))
        word = "".join(word)
        near = min((edits(word, t), t) for t in terms if edits(word, t) == 0 or len(t) > 4)
        got = lexicon.match(word)
        assert (got is not None) == (near[0] <= 1) and (got is None or (got[0] == "term") == (near[0] == 0)), word
    assert lexicon.match("worthy")[0] == "stem" and lexicon.match("wort") is None


def test_toxicity_of_held_out_texts(spark):
    rows = toxicity.document_toxicity(spark, data_root("sf0.1"))
    labels = spark.read.parquet(f"{data_root('sf0.1')}/labels.parquet")
    held = rows.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in held) / len(held) > 0.95
    assert sum(r.predicted for r in held if r.toxic) / sum(r.toxic for r in held) > 0.8
    assert all(0 <= r.score <= 1 for r in held) and toxicity.score(documents(spark, ODD), None).count() == len(ODD)


@pytest.mark.parametrize("edit", [None, 3, 20])
def test_benchmark_items_are_found_at_any_place(spark, edit):
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    items = [[word() for _ in range(n)] for n in (60, 45, 24, 18, 14, 9, 5, 3, 1)]
    texts, holds = [], []
    for k, item in enumerate(items):
        for shift in range(6):
            copy = list(item)
            if edit is not None and len(item) >= 45:
                copy[edit] = word()
            texts.append(" ".join([word() for _ in range(20 + shift)] + copy + [word() for _ in range(30)]).title())
            holds.append(k)
    docs = documents(spark, [*texts, None, "", word()])
    known = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r["at"] for r in decontaminate.find_items(docs, known).collect()}
    assert found == {(d, k): 20 + d % 6 for d, k in enumerate(holds)}
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(docs, known).collect()) == [len(texts) + i for i in range(3)]
    assert decontaminate.find_items(docs, known.limit(0)).count() == 0 == decontaminate.find_items(docs.limit(0), known).count()
