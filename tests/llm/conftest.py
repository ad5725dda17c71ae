"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

import auditflow


@pytest.fixture(scope="session")
def text_spark(spark):
    """Python workers import the library from where the tests did."""
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(auditflow.__file__))
    return spark


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain, near copies, repeated, blank, null, very long."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgàé", k=draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    out: dict[int, str | None] = {i: prose(draw.randint(1, 200)) for i in range(40)}
    shared = prose(60)
    out |= {40: None, 41: "", 42: " \n\t ", 43: "one", 44: "a b", 45: "x y z " * 300, 46: prose(6000),
            47: f"{prose(30)} {shared} {prose(9)}", 48: f"{prose(5)}\n{shared}\n\n {prose(30)}", 49: out[0],
            50: out[1], 51: out[1].upper(), 52: "w" * 5000, 53: "<|endoftext|> it's  <|endof   \x1c 中文 \xa0 12",
            54: "line\nline\n\nline # $ | <b>", 55: " ".join(out[2].split()[:-1] + ["changed"])}
    return out


@pytest.fixture(scope="session")
def docs(text_spark, texts):
    """The texts in two partitions, with columns whose names results use."""
    rows = [(i, text, "en" if i % 2 else None, "web", "clash", -1) for i, text in texts.items()]
    return text_spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, kept string, n_words int").repartition(2)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
