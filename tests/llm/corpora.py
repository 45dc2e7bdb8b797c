"""Small documents for the tests; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GAP = "[\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    """Words by the six ASCII white-space characters."""
    return [w.decode() for w in (text or "").encode().split()]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str = "en",
              source: str | None = "a") -> DataFrame:
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in texts], SCHEMA)


def prose(seed: int, n: int) -> str:
    """``n`` words that hardly repeat in any order, with a few line ends."""
    state, out = seed * 7919 + 17, []
    for i in range(n):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append(f"w{state >> 40:x}" + ("\n" if i % 9 == 8 else " "))
    return "".join(out).strip()


ODD = [(None, None), (None, "a b c"), (1, ""), (2, "  \n\t "), (3, "one"), (3, "one"), (0, "é ü 　 x")]
