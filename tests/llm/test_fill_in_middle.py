import hashlib
import re
from collections import Counter

from waitline.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form string, key long"


def expected(doc_id, text):
    """Form, part sizes and output by the plain rule."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    name = "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"42:{name}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, last = sorted((a % (n + 1), b % (n + 1)))
    p, m, s = ("".join(tokens[x:y]) for x, y in (
        (0, first), (first, last), (last, n)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return n, "plain", None, None, text
    if d % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


# Texts made up for the test.
TEXTS = [None, "", " ", "one", " one\n", "one two three", "été 日本 \U0001f600 x ",
         "keeps <P> as it is", "<M>", "a b c\x0bd\x1fe", "tail   \t\n",
         "w " * 5000, "x" * 30_000 + " " + "y" * 30_000]


def test_every_text_follows_the_rule_and_reads_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "other", i) for i in range(400)]
    rows += [(None, "no id here", None, None)] * 2 + [rows[5]] * 3
    rows += [(5, "another text with this id", None, None)]
    chunks = fim.output_chunks(spark.createDataFrame(rows, SCHEMA))
    got = Counter(map(tuple, fim.digests_of(chunks).collect()))
    want = Counter()
    for doc_id, text, _, _ in rows:
        *facts, output = expected(doc_id, text)
        want[doc_id, *facts, sha(output), sha(text)] += 1
    assert got == want
    assert {key[2] for key in got} == {"plain", "psm", "spm"}

    texts = Counter(map(tuple, fim.texts_of(chunks).collect()))
    assert texts == Counter((i, expected(i, t)[1], expected(i, t)[4])
                            for i, t, _, _ in rows)


def test_shares_follow_the_parameters(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'a b c' AS text")

    def forms(**shares):
        return {r.form for r in fim.texts_of(
            fim.output_chunks(docs, **shares)).collect()}
    assert forms(fim_percent=0) == {"plain"}
    assert forms(fim_percent=100, spm_percent=0) == {"psm"}
    assert forms(fim_percent=100, spm_percent=100) == {"spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.digests_of(fim.output_chunks(docs)).count() == 0
