"""Content-based recommendations from post titles, which also work for cold-start posts with no comments."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.operators.graph import PAGE_SIZE
from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import top_per_group
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

WORDS = Table("words", "word string, rarity double")
INTERESTS = Table("interests", "user_name string, word string, posts bigint")

# Appended to every title, so its IDF is zero. Pads the results of users with too few real matches.
_WILDCARD_WORD = ""


def learn_interests(
    history: DataFrame, store: Store, users: DataFrame | None = None
) -> None:
    """Save each title word's IDF and, per user, the number of their posts whose title contains the word."""
    titles = materialize(history.select("url", "title").distinct())
    idf = F.log(titles.count() / F.col("count")).alias("rarity")
    words = titles.select(_words("title")).groupBy("word").count().select("word", idf)

    user_history = (
        history if users is None else history.join(users, "user_name", "left_semi")
    )
    user_words = (
        user_history.select("user_name", "url", "title")
        .distinct()
        .select("user_name", _words("title"))
    )
    interests = user_words.groupBy("user_name", "word").agg(F.count("*").alias("posts"))
    with store.transaction():
        run_concurrently(
            store.spark,
            [
                partial(store.replace, WORDS, words),
                partial(store.replace, INTERESTS, interests),
            ],
        )


def match_titles(store: Store, posts: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``k`` of ``posts`` (``url``, ``title``) for each user with stored interests.

    A post's score is the maximum, over its words, of the user's TF-IDF weight times the word's normalized
    weight in the title. Unlike a sum, the maximum lets each user's exact top ``k`` be computed from each
    word's top ``k`` posts, which avoids a join explosion on common words.
    """
    words = store.read(WORDS)
    title_norm = F.sqrt(F.sum(F.col("rarity") ** 2).over(Window.partitionBy("url")))
    title_words = posts.select("url", _words("title")).join(words, "word")
    weighted = title_words.withColumn(
        "weight", F.zeroifnull(F.try_divide(F.col("rarity") ** 2, title_norm))
    )
    top_posts_by_word = (
        top_per_group(weighted, ["word"], ["weight desc", "url"], k)
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("url", "weight")).alias("shortlist"),
            F.max("weight").alias("first"),
            F.max(F.when(F.col("rank") == k, F.col("weight")).otherwise(0)).alias(
                "last"
            ),
        )
    )
    # Prune a word if its best post scores below the k-th post of another of the user's words.
    score_lower_bound = F.max(F.col("posts") * F.col("last")).over(
        Window.partitionBy("user_name")
    )
    scores = (
        lookup_join(store.read(INTERESTS), top_posts_by_word, "word")
        .withColumn("assured", score_lower_bound)
        .filter(F.col("posts") * F.col("first") >= F.col("assured"))
        .select("user_name", "posts", F.inline("shortlist"))
        .groupBy("user_name", "url")
        .agg(F.max(F.col("posts") * F.col("weight")).alias("score"))
    )
    return top_per_group(scores, ["user_name"], ["score desc", "url"], k).select(
        "user_name", "rank", "url", "score"
    )


def _words(title_col: str) -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(title_col, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.explode(F.array_append(F.array_distinct(tokens), _WILDCARD_WORD)).alias(
        "word"
    )
