"""Small document tables for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, hash long"

# Made-up texts: white space of every kind, joined marks, control strings, other scripts.
ODD_TEXTS = [None, "", " ", "\n", "one", "One two", "a  b\tc\r\nd ", " lead", "trail \n", "x\n\ny", "tab\tin word",
             "it's we'll 's 'S 12345 ... ??!", "<|endoftext|> <|im_end|>", "É é ﬁ ß Σ ΑΣ ας", "日本語 テスト　全角",
             " nbsp  em \x1c fs", "emoji 👩‍👩‍👧 👍🏽 end", "line one\nline two\nline one"]


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and that with tion ering Thble onnd reth shea anti".split()) + rng.choice(["", "", ",", "."])
                    for _ in range(n))


def documents(spark, texts: list, first: int = 0):
    """Rows with ids from ``first`` on; two extra columns carry names that operators use themselves."""
    rows = [(first + k, t, "en", f"src{k % 3}", len(t or ""), "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
