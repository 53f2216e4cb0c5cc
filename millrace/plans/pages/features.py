"""Clean and parse the numeric text fields of raw pages into labelled examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import array_literal
from millrace.functions.parsing import to_number, to_numbers
from millrace.functions.text import strip_quotes
from millrace.ml.scaling import Scaler, feature_statistics
from millrace.operators.encoding import DictionaryEncoder

# The numeric columns of a page file, in order. All but the first describe the page's own content.
NUMERIC_COLUMNS = (
    "alchemy_category_score",
    "avglinksize",
    "commonlinkratio_1",
    "commonlinkratio_2",
    "commonlinkratio_3",
    "commonlinkratio_4",
    "compression_ratio",
    "embed_ratio",
    "framebased",
    "frametagratio",
    "hasdomainlink",
    "html_ratio",
    "image_ratio",
    "is_news",
    "lengthylinkdomain",
    "linkwordscore",
    "news_front_page",
    "non_markup_alphanum_characters",
    "numberoflinks",
    "numwords_in_url",
    "parametrizedlinkratio",
    "spelling_errors_ratio",
)
CONTENT_COLUMNS = NUMERIC_COLUMNS[1:]
NUM_FEATURES = len(NUMERIC_COLUMNS)

UNKNOWN_CATEGORY = "?"


def category() -> Column:
    """Return the page category with quotes stripped, or ``UNKNOWN_CATEGORY`` if it is null."""
    return F.coalesce(strip_quotes("alchemy_category"), F.lit(UNKNOWN_CATEGORY))


def parse_category_score() -> Column:
    """Parse the crawler's category confidence score, returning null unless it is a finite number."""
    return to_number(strip_quotes("alchemy_category_score"))


def to_examples(
    pages: DataFrame, feature_cols: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return ``urlid``, ``category``, a 0/1 ``label`` and a ``features`` array. Unparseable features default to 0."""
    features = to_numbers(
        F.transform(F.array(*feature_cols), lambda text: strip_quotes(text)),
        default=0.0,
    )
    label = F.col("label").eqNullSafe(1).cast("int")
    return pages.select(
        "urlid",
        category().alias("category"),
        label.alias("label"),
        features.alias("features"),
    )


def build_feature_table(pages: DataFrame) -> DataFrame:
    """Return labelled examples with one named column per feature."""
    feature_exprs = [
        f"features[{i}] AS {name}" for i, name in enumerate(NUMERIC_COLUMNS)
    ]
    return to_examples(pages).selectExpr("urlid", *feature_exprs, "label")


def compute_feature_statistics(pages: DataFrame) -> DataFrame:
    """Compute summary statistics for each named ``feature``."""
    feature_name = F.get(array_literal(NUMERIC_COLUMNS, "string"), "position").alias(
        "feature"
    )
    return (
        feature_statistics(to_examples(pages))
        .select(feature_name, "*")
        .drop("position")
    )


def encode_category(examples: DataFrame) -> tuple[DataFrame, Scaler]:
    """Add ``flag``, the category index in code point order, and also return a scaler for its one-hot encoding."""
    encoder = DictionaryEncoder(examples, "category")
    counts = [count for _, count in sorted(encoder.entries.drop("category").collect())]
    return encoder.encode(examples).withColumnRenamed(
        encoder.index, "flag"
    ), Scaler.of_flags(counts)
