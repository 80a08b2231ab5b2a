"""Default stop word table for English tweet archives that don't include one."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from postlytics.sources import schemas

# Spark's English list starts with the standard function words. The contractions and modal verbs
# that follow carry meaning in short tweets, so they are not treated as stop words here.
FUNCTION_WORD_COUNT = 127

# Artifacts of tokenizing tweets on spaces: markup, punctuation and shorthand.
TWEET_NOISE_TOKENS = ("&amp;", "", ".", "rt", "-", "w/", "&")


def english_stopwords(spark: SparkSession) -> DataFrame:
    """Return English function words and tweet noise tokens with the ``stopwords`` table schema."""
    function_words = StopWordsRemover.loadDefaultStopWords("english")[
        :FUNCTION_WORD_COUNT
    ]
    words = [*function_words, *TWEET_NOISE_TOKENS]
    return spark.createDataFrame([(word,) for word in words], schemas.STOPWORDS)
