"""Small made-up tables for the corpus operators, odd rows included."""

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, id string, row int, size string"

# Columns after n_chars carry names that the operators use for themselves.
EXTRA = ("x", 7, "y")


def documents(spark, texts, sources=("a", "b"), langs=("en",)):
    rows = [
        (i, text, sources[i % len(sources)], langs[i % len(langs)], len(text or ""), *EXTRA) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def words(n, seed=0):
    """``n`` different made-up words, separated by spaces."""
    return " ".join(f"{chr(97 + (i * 7 + seed) % 26)}w{seed}x{i}" for i in range(n))


ODD = [None, "", " \n\t ", "a", "é漢🙂", "one two", "one two", words(40), words(40), "=" * 400, words(3000, 5)]
