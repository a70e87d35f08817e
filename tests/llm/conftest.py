import pytest

from souk.llm.frames import read_table


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "documents").cache()


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows with nulls, blanks, repeats, a long text and columns named like results."""
    text = "One passage that stands in several documents, word for word.\nAnother line with enough letters in it."
    rows = [
        (1, text, "en"), (2, text, "en"), (3, text, None), (3, text, None), (4, None, None), (5, "", "en"),
        (6, " \n\t ", "en"), (7, "word", "en"), (8, "long " * 60_000, "en"), (9, "été 日本語 \U0001f600\n" * 3, "fr"),
        (None, text, "en"), (None, None, None),
    ]
    return spark.createDataFrame(
        [(*row, "s", 1, True, 0, "x") for row in rows],
        "doc_id long, text string, lang string, source string, id int, kept boolean, n int, key string")
