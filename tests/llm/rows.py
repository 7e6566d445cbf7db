"""Small documents for the corpus tests. All texts are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))


def docs(spark: SparkSession, texts, sources=None, langs=None, parts: int = 3) -> DataFrame:
    """Documents numbered from 1; ``texts`` may hold nulls."""
    sources = sources or ["a"] * len(texts)
    langs = langs or ["en"] * len(texts)
    rows = [(i + 1, t, g, s, None if t is None else len(t)) for i, (t, s, g) in enumerate(zip(texts, sources, langs))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


ODD = [None, "", " ", "\n\n", "one", "one", "Zwölf Boxkämpfer 🙂 jagen", "a  b\t\tc \n", "\\ <|end|> [INST] </s>", LONG, LONG]
ODD_SOURCES = [None, "a", "a", "", None, "b", "ü", "b", "a", "a", "b"]
ODD_LANGS = ["en", None, "de", "", "en", "en", "de", "en", "en", "en", None]


def odd(spark: SparkSession) -> DataFrame:
    """Nulls, empty, equal and very long texts, and extra columns named like
    those that operations use inside."""
    extra = {c: "doc_id" for c in ("hash", "place", "rank", "times", "cut", "doc", "pos", "size", "bits", "of_doc")}
    return docs(spark, ODD, ODD_SOURCES, ODD_LANGS).selectExpr("*", *(f"{v} as {k}" for k, v in extra.items()))
