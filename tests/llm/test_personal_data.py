import random
import re

from quarry.llm.personal_data import find_personal_data
from tests.llm.brute import ODD_TEXTS, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    checks = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")), "phone": lambda: 9 <= len(digits) <= 15,
              "card": lambda: 13 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0}
    return checks[kind]()


def expected(text):
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])]


def spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.known] for r in rows}


def test_known_forms_match_plain_search(spark):
    r = random.Random(4)
    # Made-up fragments, many of them nearly valid; the card numbers are the usual test numbers.
    parts = ["a.b@c.de", "a@b", "@x.y", "é@ü.de", "x_y@m.n.o@p.q", "1.2.3.4", "1.2.3.256", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "378282246310005", "+1 (234) 555-0100", "+12", "++4 4 4 4 4 4 4 4 4)", "12", " ", "\n", "-", ".", "😀", "word", "7"]
    docs = {i: "".join(r.choice(parts) + r.choice(["", " ", " "]) for _ in range(r.randrange(25))) for i in range(400)}
    docs |= {1000 + i: t for i, t in enumerate([*ODD_TEXTS, "1" * 20_000, "1 " * 20_000, "a@" * 20_000, "a." * 20_000])}
    found = spans(find_personal_data(documents(spark, list(docs.items()))).collect())
    assert {i: found.get(i, []) for i in docs} == {i: expected(t) for i, t in docs.items()}


def test_contexts_lead_to_further_identifiers(spark):
    r = random.Random(5)
    # Made-up contact lines: what stands after "reach me:" is an address, once written in an unknown form.
    rows = [(i, f"text {i} and reach me: user{i}@mail.example soon") for i in range(40)]
    rows += [(100, "hello, reach me: user77(at)mail.example soon"), (101, "hello, reach me: user_0077 soon"), (102, "version: build_0077 soon")]
    rows += [(200 + i, " ".join(r.choice(["alpha", "beta", "x12345678"]) for _ in range(30))) for i in range(40)]
    out = {x.doc_id: x for x in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, rows[41][1][s.start:s.end]) for s in out[101].learned] == [("email", "user_0077")]
    assert 102 not in out and all(i not in out for i in range(200, 240))
    assert all(out[i].learned == [] and len(out[i].known) == 1 for i in range(40))


def test_secrets_after_a_learned_context(spark):
    r = random.Random(6)
    # Made-up keys and checksums: random hexadecimal digits.
    key = lambda: "a1" + "".join(r.choice("0123456789abcdef") for _ in range(38))
    rows = [(i, f'{r.choice("pqrs")} {r.choice("tuvw")} api_token = "{key()}"') for i in range(20)]
    rows += [(50, 'my api_token = "short-key-77"'), (51, f"{key()} alone"), (52, 'colour = "blue-00000077"')]
    out = {x.doc_id: [rows_by_id[x.doc_id][s.start:s.end] for s in x.secrets] for rows_by_id in [dict(rows)]
           for x in find_personal_data(documents(spark, rows)).collect()}
    assert all(len(out[i]) == 1 and len(out[i][0]) == 40 for i in range(20))
    assert out[50] == ["short-key-77"] and 51 not in out and 52 not in out


def test_context_is_read_from_the_whole_text(spark):
    # Made-up lines: another token stands shortly before each address.
    rows = [(i, f"see build{i:05} id: user{i}@mail.example") for i in range(10)] + [(50, "see build00050 id: user_0050")]
    out = {x.doc_id: x for x in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, rows[10][1][s.start:s.end]) for s in out[50].learned] == [("email", "user_0050")]


def test_odd_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
    out = find_personal_data(documents(spark, [(None, "x a@b.cd"), (1, "a@b.cd"), (1, "a@b.cd"), (1, "é a@b.cd")])).collect()
    assert sorted((r.doc_id or 0, [(s.start, s.end) for s in r.known]) for r in out) == [(0, [(2, 8)]), (1, [(0, 6)]), (1, [(2, 8)])]
