"""Review analytics: per-product summaries and repeated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storeline.functions.text import has_text


def review_summary_by_product(reviews: DataFrame) -> DataFrame:
    """Counts, rating histogram, invalid ratings, mean valid rating and reviews with text."""
    r = F.col("rating")
    valid = r.between(1, 5)
    return (reviews.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("customer_id").alias("reviewers"),
                 *[F.count_if(r == k).alias(f"rating_{k}") for k in range(1, 6)],
                 F.count_if(r.isNotNull() & ~valid).alias("invalid_ratings"),
                 F.avg(F.when(valid, r)).alias("mean_rating"),
                 F.count_if(has_text(F.col("review_text"))).alias("with_text")))


REVIEW_SUMMARY_BY_PRODUCT_SQL = """
SELECT product_id, count(*)::BIGINT AS reviews, count(DISTINCT customer_id)::BIGINT AS reviewers,
       count(*) FILTER (WHERE rating = 1)::BIGINT AS rating_1,
       count(*) FILTER (WHERE rating = 2)::BIGINT AS rating_2,
       count(*) FILTER (WHERE rating = 3)::BIGINT AS rating_3,
       count(*) FILTER (WHERE rating = 4)::BIGINT AS rating_4,
       count(*) FILTER (WHERE rating = 5)::BIGINT AS rating_5,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5)::BIGINT AS invalid_ratings,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5)::DOUBLE AS mean_rating,
       count(*) FILTER (WHERE regexp_matches(review_text, '[^\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]'))::BIGINT AS with_text
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id
"""


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """(product, customer) pairs with several reviews, with the first and last rating by review id."""
    first = F.min(F.struct("review_id", "rating")).getField("rating")
    last = F.max(F.struct("review_id", "rating")).getField("rating")
    return (reviews.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("product_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("review_count"), first.alias("first_rating"),
                 last.alias("last_rating"))
            .where(F.col("review_count") > 1)
            .withColumn("rating_change", (F.col("last_rating") - F.col("first_rating")).cast("int")))


REPEAT_REVIEWS_SQL = """
SELECT product_id, customer_id, count(*)::BIGINT AS review_count,
       (array_agg(rating ORDER BY review_id))[1]::INT AS first_rating,
       (array_agg(rating ORDER BY review_id DESC))[1]::INT AS last_rating,
       ((array_agg(rating ORDER BY review_id DESC))[1] - (array_agg(rating ORDER BY review_id))[1])::INT
         AS rating_change
FROM reviews WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY product_id, customer_id HAVING count(*) > 1
"""
