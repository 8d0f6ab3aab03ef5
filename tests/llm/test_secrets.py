"""Secret scans. Every credential here is made up for the tests."""

import hashlib
import os
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.secrets import document_secrets, find_secrets, named_literals, secret_spans


def plain_base(text):
    """The fixed patterns as stated, greedy, failing matches dropped."""
    patterns = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    found = [(k, *m.span()) for k, p, g, n in patterns for m in re.finditer(p, text) if len(m[g]) >= n]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


PIECES = st.sampled_from(["password", "SECRET", "toKen", "Token", "api_key", "=", ": ", '"', "abc", "12345678", "AKIA",
                          "ABCDEFGHIJKL", "0123456789abcdef", "\n", " ", "é", "x", "\U0001f600", "="])


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_patterns_match_their_plain_form(text):
    assert [s for s in secret_spans(text) if s[0] != "named"] == plain_base(text)


def test_names_and_constants():
    text = "DEFAULT = 'hunter2-Zq91x'\ndbPassphrase: DEFAULT\ncolour = 'hunter3-Zq91x'\n"
    start = text.index("hunter2")
    assert secret_spans(text) == [("named", start, start + 13)]
    assert [(n, v) for n, v, _ in named_literals("a = 'x' + 'y'\nb => a")] == [("a", "xy"), ("b", "xy")]
    assert secret_spans("credentials = 'changeme'") == []
    assert secret_spans("passphrase =\nhostname2-Zq = 5") == []


def seconds(text):
    start = time.perf_counter()
    secret_spans(text)
    return time.perf_counter() - start


def test_hostile_texts_take_little_time():
    text = "a = 'hunter2-Zq91x'\n" + "a = a + a\n" * 2000 + "passphrase = a"
    assert secret_spans(text) == [("named", 5, 18)] and seconds(text) < 1
    assert seconds("a:" + " " * 200_000 + "= 5") < 1
    assert seconds("a: &'b" + " " * 200_000 + "c = 5") < 1
    many = "a = " + " + ".join(f"'hunter{i}-Zq'" for i in range(5000)) + "\n" + "passphrase = a\n" * 5000
    assert len(secret_spans(many)) == 5000 and seconds(many) < 2


@pytest.mark.parametrize("target", [
    'config["password"]', "os.environ['DB_PASSWORD']", 'config["db"][ "password" ]', "password[]", "password: str", "password: Optional[str]",
    "private password?: string", "val password: String?", "const PASSWORD: &'static str", "password: str | None", "let password: Map<string, string>",
    'config["password"]: str', "note: password"])
def test_subscripts_and_typed_names(target):
    text = f'{target} = "hunter2-Zq91x!"'
    start = text.index("hunter2")
    assert any(s <= start and e >= start + 13 for _, s, e in secret_spans(text))
    assert secret_spans(text.replace("password", "colour").replace("PASSWORD", "COLOUR")) == []


def test_types_are_no_constants():
    assert secret_spans("colour: str = 'hunter3-Zq91x'\npassphrase: str\n") == []
    assert secret_spans("f(password: str, colour='hunter3-Zq91x')") == []


def test_odd_rows(spark):
    long = "word " * 200_000 + "token = abcdefgh12"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, None), (3, long, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    out = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(df).collect()}
    assert out == {1: [], 2: [], 3: [("assign", 1_000_000, 1_000_018)]}
    assert find_secrets(df.limit(0)).count() == 0


def test_document_digests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_secrets(spark, folder).collect()
    assert len(found) == len(texts) and sum(r.n_assign for r in found) > 0
    for r in found:
        base = plain_base(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in base).encode()).hexdigest()
