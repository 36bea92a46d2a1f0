"""Words that set the reviews of unhappy buyers apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Every word of review titles and messages with its log ratio of low to other reviews.

    reviews: silver reviews; scores from 1 to 5 count, 1 and 2 are low. A word counts once
    per review, in lower case with its accents. weight compares the smoothed shares of low
    and of other reviews that contain the word, among reviews with any word.
    """
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    worded = reviews.where(F.col("review_score").between(1, 5)).select(
        (F.col("review_score") <= 2).alias("low"), F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words")
    ).where(F.size("words") > 0)
    sizes = worded.agg(F.struct(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("other"))).scalar()
    terms = worded.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews")
    )
    share = lambda n, total: (n + 1) / (total + 2)
    other = F.col("reviews") - F.col("low_reviews")
    return terms.withColumn("weight", F.log(share(F.col("low_reviews"), sizes["low"]) / share(other, sizes["other"])))
