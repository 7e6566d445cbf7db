from kassa.llm import lines
from tests.llm.rows import ODD, docs, odd

NOTICE = "all rights reserved by nobody"


def test_lines_of_many_sites_stay_once(spark):
    two = "this line is on two sites"
    texts = [f"first text\n{NOTICE}\n", f" {NOTICE} ", f"{NOTICE}\nlast {two}\n{NOTICE}", f"last {two}", "short line", "short line", "short line"]
    found = lines.remove_boilerplate(docs(spark, texts, ["a", None, "b", "a", "a", "b", "c"]), removed="gone", length="n_chars")
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["text"] for i in range(1, 8)] == [texts[0], "", f"last {two}", *texts[3:]]
    assert [rows[i]["gone"] for i in range(1, 8)] == [0, 1, 2, 0, 0, 0, 0]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_outer_white_space_makes_no_difference(spark):
    texts = [f"{before}{NOTICE}{after}" for before, after in (("", ""), ("\t", ""), ("", "\r"), ("\u00a0 ", "\u3000"))]
    found = lines.remove_boilerplate(docs(spark, texts, ["a", "b", "c", "d"]))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == [texts[0], "", "", ""]


def test_short_lines_need_more_sites(spark):
    notice, everywhere = "版权所有未经许可不得转载", "All rights reserved."
    texts = [f"{notice}\n{everywhere}\nYes." if i < 3 else f"{everywhere}\nYes." if i < 9 else everywhere for i in range(12)]
    found = lines.remove_boilerplate(docs(spark, texts, [f"site{i}" for i in range(12)]))
    rows = {r["doc_id"]: r["text"] for r in found.collect()}
    assert [rows[i] for i in range(1, 13)] == [texts[0], *["Yes."] * 8, *[""] * 3]


def test_near_the_threshold_sites_are_counted(spark):
    """With a very coarse sketch, estimates alone would be wrong."""
    texts, sites = [], []
    for n in range(1, 31):
        texts += [f"line number {n} of this test"] * n
        sites += [f"site{i}" for i in range(n)]
    found = lines.remove_boilerplate(docs(spark, texts, sites), min_sites=15)
    left = [r["text"] for r in found.collect() if r["text"]]
    assert sorted(left) == sorted(t for i, t in enumerate(texts) if int(t.split()[2]) < 15 or t not in texts[:i])


def test_odd_documents(spark):
    given = odd(spark)
    found = lines.remove_boilerplate(given)
    assert found.columns == given.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(ODD, 1))
    assert lines.remove_boilerplate(docs(spark, [])).count() == 0
