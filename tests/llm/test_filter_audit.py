"""The audit of filters against applying them one by one."""

from itertools import permutations

from stratarates.llm.filter_audit import audit_text_filters

# Made-up texts, some of them copies of each other.
PLAIN = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    PLAIN, PLAIN, PLAIN + " #", "short text", "short text", "SHORT", "", None, "same " * 300, ("Same% " * 300), PLAIN.upper(),
    "tab\tand\x0bline\nends", PLAIN + " x", "a" * 50000, "A" + "b" * 49, "A" + "b" * 48, " ".join(["x", "y"] * 150), PLAIN, "   ",
]
SOURCES = ["web", "web", None, "", "books", "web"]


def _brute_force(docs, labels):
    letters = "ABCDE"
    seen, failing = set(), {}
    for doc_id, text, source in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        text = text or ""
        for gap in "\t\n\x0b\x0c\r":
            words = text.replace(gap, " ") if gap == "\t" else words.replace(gap, " ")
        words = [w for w in words.split(" ") if w]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": text in seen,
        }
        seen.add(text)
        failing.setdefault(source or "", []).append((doc_id, {f for f in letters if fails[f]}))
    out = {}
    for part, own in failing.items():
        shapley = dict.fromkeys(letters, 0)
        for order in permutations(letters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d, fails in left if f in fails]
                early = sum(f in fails for _, fails in own) - len(gone)
                left = [(d, fails) for d, fails in left if f not in fails]
                shapley[f] += len(gone)
                lost = [sum(labels.get(d, (0, 0))[k] == 1 for d in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), early, sum(fails == {f} for _, fails in own), *lost, f]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return out


def test_audit_equals_applying_every_order(spark):
    docs = [(i * 3 % 19, text, SOURCES[i % 6]) for i, text in enumerate(TEXTS)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 19, 2)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id LONG, text STRING, source STRING, part STRING")
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(1, None, None)], "doc_id LONG, quality INT, toxic INT")
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_text_filters(table, marks).collect()}
    expected = _brute_force(docs, labels)
    assert len(got) == 3 * 600
    assert got == expected


def test_audit_of_nothing_and_of_rows_without_ids(spark):
    labels = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (5, "a", "s")], "doc_id LONG, text STRING, source STRING")
    assert audit_text_filters(docs.limit(0), labels).count() == 0
    got = {r.part: r for r in audit_text_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (got["s"].removed, got["s"].kept) == (0, 1) and got[""].removed == 2
