"""Loads the Public Suffix List as a ``suffix_rules`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmill.schemas import SCHEMAS

# Spark's HTTP client ships a copy of the list as this classpath resource.
_BUNDLED_LIST = "mozilla/public-suffix-list.txt"
_PRIVATE_SECTION_MARKER = "// ===BEGIN PRIVATE DOMAINS==="


def parse_suffix_list(spark: SparkSession, text: str) -> DataFrame:
    """Parse rules from the Public Suffix List's published text format (about 10,000 lines)."""
    icann_text, _, private_text = text.partition(_PRIVATE_SECTION_MARKER)
    rules = [
        (line.split()[0].lower(), section)
        for section, section_text in (("icann", icann_text), ("private", private_text))
        for line in section_text.splitlines()
        if line.strip() and not line.startswith("//")
    ]
    return spark.createDataFrame(rules, SCHEMAS["suffix_rules"])


def load_bundled_suffix_rules(spark: SparkSession) -> DataFrame:
    """Load the suffix list bundled with Spark, which may be a few years out of date."""
    stream = spark._jvm.java.lang.ClassLoader.getSystemResourceAsStream(_BUNDLED_LIST)
    if stream is None:
        raise FileNotFoundError(
            "This Spark has no public suffix list; provide a suffix_rules table."
        )
    try:
        return parse_suffix_list(spark, stream.readAllBytes().decode("utf-8"))
    finally:
        stream.close()
