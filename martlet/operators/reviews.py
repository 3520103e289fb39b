"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complaint_words(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Per category, in how many bad (score 1 or 2) and good (4 or 5) reviews each word stands.

    ``items`` needs ``order_id`` and ``product_category_en``; a review belongs once to every category in its
    order.  A word is a run of letters and combining marks that begins with a letter, in lower case.  Reviews
    without words, without items or with another score take no part, and a repeated (review, order) counts once.
    Shares are of the category's bad or good reviews, NULL where there are none; ``excess`` is their difference.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    found = F.regexp_extract_all(text, F.lit(r"(\p{L}[\p{L}\p{M}]*)"), F.lit(1))
    worded = (reviews.where("review_score in (1, 2, 4, 5)")
              .select("review_id", "order_id", (F.col("review_score") < 3).cast("long").alias("bad"),
                      F.array_distinct(F.transform(found, F.lower)).alias("words"))
              .where(F.size("words") > 0).dropDuplicates(["review_id", "order_id"]))
    judged = worded.join(items.select("order_id", "product_category_en").distinct(), "order_id")
    sums = (F.sum("bad").alias("bad_reviews"), F.sum(1 - F.col("bad")).alias("good_reviews"))
    totals = judged.groupBy(F.col("product_category_en").alias("category")).agg(*sums).withColumnsRenamed(
        {"bad_reviews": "all_bad", "good_reviews": "all_good"})
    counts = judged.select("product_category_en", "bad", F.explode("words").alias("word")).groupBy(
        "product_category_en", "word").agg(*sums)
    shares = {"bad_share": F.try_divide("bad_reviews", "all_bad"), "good_share": F.try_divide("good_reviews", "all_good")}
    return (counts.join(totals, F.col("product_category_en").eqNullSafe(F.col("category"))).withColumns(shares)
            .select("product_category_en", "word", "bad_reviews", "good_reviews", "bad_share", "good_share",
                    (F.col("bad_share") - F.col("good_share")).alias("excess")))
