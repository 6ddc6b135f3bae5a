"""Settings shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit

from revloom.llm.mixing import MixtureConfig, map_source_to_domain
from revloom.llm.url_filter import ALLOW, BLOCK, UrlRule

# Documents with a quality classifier score below this threshold are rejected.
MIN_QUALITY_SCORE = 0.7

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Curated sources by domain. All other sources default to "web".
DOMAINS = {"reference": ("src1", "src2"), "books": ("src3", "src4", "src5", "src6")}

MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 55, "books": 25, "reference": 20},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    },
    max_epochs=3,
)


def source_domain() -> Column:
    """Map a document's ``source`` to its domain."""
    return map_source_to_domain(col("source"), DOMAINS, otherwise="web")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` labelled high quality and not held out, with ``is_trusted`` set."""
    train_positives = labels.filter((col("quality") == 1) & ~is_held_out())
    return train_positives.select("doc_id", lit(True).alias("is_trusted")).distinct()
