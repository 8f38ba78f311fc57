"""Operators return columns of their input as they were, whatever their names."""

import pytest
from pyspark.sql import functions as F

from stratum.llm.curriculum import mix_sources
from stratum.llm.license_scan import scan_licenses
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.page_text import extract_text
from stratum.llm.periodic_runs import find_runs
from stratum.llm.quality_rules import text_counts
from stratum.llm.suffix_dedup import remove_repeated_passages
from stratum.llm.vector_links import link_vectors

NAMES = ["_text", "_words", "_row", "_place", "_slice", "_source", "_page", "_vector", "_component", "_named", "_least", "given_0"]
TEXT = "one two three four five six seven eight nine ten"


@pytest.mark.parametrize("operator", [
    mix_sources, near_duplicates, remove_repeated_passages, text_counts, scan_licenses, find_runs,
    lambda docs: extract_text(docs, html_col="text"), lambda docs: link_vectors(docs, id_col="doc_id"),
])
def test_names_of_working_columns(spark, operator):
    docs = spark.createDataFrame(
        [(1, TEXT, "a", "http://a.org/1", [1.0, 0.0]), (2, TEXT, None, None, [1.0, 0.0]), (3, None, "a", "http://a.org/2", None)],
        "doc_id long, text string, source string, url string, embedding array<double>",
    )
    given = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in NAMES])
    found = operator(given)
    assert found.columns[: len(given.columns)] == given.columns
    assert sorted(tuple(r[n] for n in NAMES) for r in found.collect()) == sorted(tuple(r[n] for n in NAMES) for r in given.collect())


def test_arguments_may_name_such_columns(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, TEXT), (3, "else")], "_row long, _text string")
    found = near_duplicates(docs, "_row", text_col="_text").collect()
    assert sorted((r["_row"], r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3)]
