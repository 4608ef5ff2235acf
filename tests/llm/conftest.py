import pytest

ODD = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeated rows, clashing column names."""
    long = " ".join(f"word{i % 997} runs on." for i in range(30_000))
    prose = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion for the king and his old cat."
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, prose, "en", "a", None), (4, prose, "fr", None, 1),
            (4, prose, "fr", None, 1), (5, long, "en", "a", 2), (6, " \n\t ", "en", "b", 3), (None, prose, "en", "b", 4),
            (7, "\U0001f600 é\n" * 40, "de", "b", 5), (8, prose.upper() + " It ended.", "en", "a", 6)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], ODD)
