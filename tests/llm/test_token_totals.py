from kassa.llm.bpe import read_ranks
from kassa.llm.token_totals import TokenTotals, signed_sums
from tests.llm.rows import odd


def test_changes_add_up(spark, scratch):
    ranks = read_ranks(spark)
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.read().count() == 0

    def sums(rows):
        return signed_sums(spark.createDataFrame(rows, "sign int, source string, lang string, text string"), ranks, "v1")

    assert totals.commit("one", sums([(1, "a", "en", "the cat"), (1, "a", "en", None), (1, None, "en", "the"), (None, "a", "en", "x")]))
    assert not totals.commit("one", sums([(1, "a", "en", "the cat")]))
    # A text is revised, one moves to another source, one is deleted.
    totals.commit("two", sums([(-1, "a", "en", "the cat"), (1, "a", "en", "the cat the"), (-1, None, "en", "the"), (1, "b", "en", "the"), (-1, "a", "en", None)]))
    again = TokenTotals(spark, f"{scratch}/totals")
    assert sorted(map(tuple, again.read().collect())) == [("a", "en", "v1", 1, 3), ("b", "en", "v1", 1, 1)]


def test_of_two_attempts_one_counts(spark, scratch):
    totals = TokenTotals(spark, scratch + "/totals")
    sums = signed_sums(odd(spark).selectExpr("1 as sign", "source", "lang", "text"), read_ranks(spark), "v1")
    totals.commit("one", sums)
    once = sorted(map(tuple, totals.read().collect()), key=str)
    # A second run that began before the first had finished.
    sums.selectExpr("*", "'one' as batch", "'zz' as attempt").write.mode("append").parquet(totals.deltas)
    spark.createDataFrame([("one", "zz")], "batch string, attempt string").write.mode("append").parquet(totals.commits)
    assert sorted(map(tuple, totals.read().collect()), key=str) == once
