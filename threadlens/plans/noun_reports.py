"""Reports on nouns beyond plain counts: ties between them, phrases, chart series, gaps of the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.tagging import is_noun
from threadlens.functions.text import lower_text, noun_job_tokens
from threadlens.functions.time import hour_start
from threadlens.operators.ranking import top_k, top_k_global
from threadlens.operators.words import count_words, tag_words
from threadlens.plans.common import HOT_COMMUNITY, STOP_LIST, comment_nouns, current_comments
from threadlens.plans.corpus import lexicon_from_tagged_corpus
from threadlens.plans.feed_reports import community_top_nouns
from threadlens.sources.tables import bounded_broadcast, read_feed, read_lexicon, stop_word_list

BREAKS = "[\\n.,;:!?]"


def related_nouns(spark: SparkSession, tables_dir: str, top: int = 100, k: int = 10) -> DataFrame:
    """For each of the ``top`` nouns of the feed, the ``k`` nouns most strongly tied to it.

    ``comments`` counts the comments that hold both. The score is that number times the logarithm of
    how much more often they meet than independent nouns would. Within a comment, only pairs with a
    top noun are formed.
    """
    comments = current_comments(spark, tables_dir, ["id", "body"])
    total = comments.count()
    per_comment = count_words(comment_nouns(spark, tables_dir, ["id"], comments), ["id"])
    nouns = per_comment.groupBy("word").agg(F.sum("count").alias("count"), F.count("*").alias("comments"))
    tops = top_k_global(nouns, top).select("word", F.lit(True).alias("is_top"))
    marked = per_comment.select("id", "word").join(F.broadcast(tops), "word", "left")  # ``top`` rows
    sets = marked.groupBy("id").agg(F.collect_list(F.when(F.col("is_top"), F.col("word"))).alias("tops"),
                                    F.collect_list("word").alias("nouns")).where(F.size("tops") > 0)
    pairs = sets.select(F.explode("tops").alias("word"), "nouns").select(
        "word", F.explode("nouns").alias("related")).where("word != related").groupBy("word", "related").agg(
        F.count("*").alias("both"))
    having = lambda side, name: nouns.select(F.col("word").alias(side), F.col("comments").alias(name))
    counted = pairs.join(having("word", "x"), "word").join(having("related", "y"), "related")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    tied = counted.where(exact("both") * F.lit(total) > exact("x") * exact("y")).withColumn(
        "score", F.col("both") * F.log(F.col("both").cast("double") * total / (F.col("x").cast("double") * F.col("y"))))
    return top_k(tied, k, ["word"], [F.col("score").desc(), F.col("related")]).select(
        "word", "related", F.col("both").alias("comments"), "score", "rank")


def distinctive_nouns(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` nouns of each community that set it apart from the whole feed.

    The score is a noun's count there times the logarithm of how much larger its share of the
    community's nouns is than its share of the feed's.
    """
    counts = count_words(comment_nouns(spark, tables_dir, ["community"]), ["community"])
    words = counts.groupBy("word").agg(F.sum("count").alias("in_feed"))
    communities = counts.groupBy("community").agg(F.sum("count").alias("nouns"))
    feed = communities.agg(F.sum("nouns").alias("feed_nouns"))
    joined = counts.join(words, "word").join(communities, "community").join(F.broadcast(feed))  # one row
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    share, feed_share = F.col("count") / F.col("nouns"), F.col("in_feed") / F.col("feed_nouns")
    above = joined.where(exact("count") * exact("feed_nouns") > exact("in_feed") * exact("nouns")).withColumn(
        "score", F.col("count") * F.log(share / feed_share))
    return top_k(above, k, ["community"], [F.col("score").desc(), F.col("word")]).select(
        "community", "word", "count", "score", "rank")


def top_noun_phrases(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most used phrases of each community: adjectives, if any, and then nouns, two words at least.

    A phrase is as long as it can be, ends at punctuation, line ends and stop words, and counts as
    often as it occurs. Words are tagged as rows, so that the lexicon can be joined; then each piece of
    text is put together again as one string of words that carry their kind, in which a pattern finds
    the phrases.
    """
    stops, lexicon = stop_word_list(spark, tables_dir, STOP_LIST), read_lexicon(spark, tables_dir)
    pieces = current_comments(spark, tables_dir, ["id", "community", "body"]).select(
        "id", "community", F.posexplode(F.split(lower_text("body"), BREAKS)).alias("piece", "text"))
    words = pieces.select("id", "community", "piece", F.posexplode(noun_job_tokens("text")).alias("pos", "word"))
    stopped = stops.drop_rows(words, "word").select("id", "community", "piece", "pos", "word")
    kind = F.when(is_noun("tag"), "N").when(F.col("tag") == "JJ", "J")
    # Words that belong to no phrase leave a gap in the positions.
    kept = tag_words(stopped, lexicon).withColumn("kind", kind).where("kind is not null")
    ordered = kept.groupBy("id", "community", "piece").agg(
        F.sort_array(F.collect_list(F.struct("pos", "kind", "word"))).alias("words"))
    after_gap = lambda word, i: (i > 0) & (F.get("words", i - 1)["pos"] + 1 != word["pos"])
    text = F.array_join(F.transform("words", lambda word, i: F.concat(
        F.when(after_gap(word, i), " |").otherwise(""), F.lit(" "), word["kind"], word["word"])), "")
    found = ordered.select("community", F.explode(F.regexp_extract_all(
        text, F.lit("(?: J[^ ]++)*+(?: N[^ ]++)++"), 0)).alias("marked"))
    phrases = found.where(F.length("marked") - F.length(F.replace("marked", F.lit(" "))) > 1).select(
        "community", F.substring(F.regexp_replace("marked", " [JN]", " "), 2, 1 << 30).alias("phrase"))
    counts = phrases.groupBy("community", "phrase").agg(F.count("*").alias("count"))
    return top_k(counts, k, ["community"], [F.col("count").desc(), F.col("phrase")]).select(
        "community", "phrase", "count", "rank")


def noun_chart_series(spark: SparkSession, tables_dir: str, community: str = HOT_COMMUNITY, k: int = 10) -> DataFrame:
    """The ``k`` top nouns of a community as gap-free hourly series: one row per noun and hour.

    ``last_day`` sums up the hour and the 23 before it.
    """
    comments = current_comments(spark, tables_dir, ["community", "created_utc", "body"]).where(
        F.col("community") == community.lower()).select(hour_start("created_utc").alias("hour_start"), "body")
    hourly = count_words(comment_nouns(spark, tables_dir, ["hour_start"], comments), ["hour_start"])
    tops = top_k_global(hourly.groupBy("word").agg(F.sum("count").alias("count")), k)
    span = comments.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    words = tops.agg(F.collect_list("word").alias("words"))  # one row with ``k`` words
    axis = hours.join(F.broadcast(words)).select(F.explode("words").alias("word"), "hour_start")
    day = Window.partitionBy("word").orderBy("hour_start").rowsBetween(-23, 0)
    return axis.join(hourly, ["word", "hour_start"], "left").fillna(0, ["count"]).select(
        "word", "hour_start", "count", F.sum("count").over(day).alias("last_day"))


def lexicon_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of comments that the lexicon lacks, the tag the rules give them and that of the tagged corpus.

    ``noun_error`` marks words that only one of the two calls a noun.
    """
    stops, lexicon = stop_word_list(spark, tables_dir, STOP_LIST), read_lexicon(spark, tables_dir)
    words = current_comments(spark, tables_dir, ["body"]).select(F.explode(noun_job_tokens("body")).alias("word"))
    counts = count_words(stops.drop_rows(words, "word"))
    missing = counts.join(bounded_broadcast(lexicon.select("word")), "word", "left_anti")
    learned = lexicon_from_tagged_corpus(spark, tables_dir).select("word", F.col("tag").alias("corpus_tag"))
    tagged = tag_words(missing, lexicon, tag="rule_tag").join(learned, "word", "left")
    return tagged.select("word", "count", "rule_tag", "corpus_tag", F.coalesce(
        is_noun("rule_tag") != is_noun("corpus_tag"), F.lit(False)).alias("noun_error"))


def noun_example_comments(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-rated comments that hold each of the top nouns of a community.

    Ties go to the later comment, then to the larger id. Texts are fetched for the chosen comments
    only. A token that is a top noun is a noun wherever it stands, since tags depend on the word alone.
    """
    comments = current_comments(spark, tables_dir, ["id", "received_at", "community", "created_utc", "score", "body"])
    tokens = comments.select("id", "received_at", "community", "created_utc", "score",
                             F.explode(F.array_distinct(noun_job_tokens("body"))).alias("word"))
    tops = bounded_broadcast(community_top_nouns(spark, tables_dir).select("community", "word"))
    best = top_k(tokens.join(tops, ["community", "word"], "left_semi"), k, ["community", "word"],
                 [F.col("score").desc(), F.col("created_utc").desc(), F.col("id").desc()])
    chosen = best.select("community", "word", "rank", "id", "received_at")
    texts = read_feed(spark, tables_dir).select("id", "received_at", "link_id", "score", F.col("body").alias("comment"))
    # A comment may have been delivered several times.
    return chosen.join(texts, ["id", "received_at"]).dropDuplicates(["community", "word", "rank"]).select(
        "community", "word", "rank", "id", "link_id", "score", "comment")
