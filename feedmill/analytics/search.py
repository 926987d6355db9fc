"""Batch full-text search over posts and comments, ranked by BM25.

The site's main language has no spaces, so documents are tokenised into character bigrams. A common
bigram occurs in most documents, and joining every query to all of them would be quadratic. The
search uses MaxScore-style pruning (Turtle and Flood, 1995) and still returns exact results:

1. Score the few documents with the highest weights for a query's terms to set a score threshold.
2. Retrieve documents that can reach the threshold via the rarest term they share with the query.
   The upper bound on the more frequent terms' contribution gives a minimum weight for that term.
3. Join postings on term and weight tier, so postings in lower tiers are never matched.

Duplicate documents are indexed and scored once.
"""

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.markup import extract_all_matches
from feedmill.operators.lookup import lookup
from feedmill.operators.ordering import top_n_per_group
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.operators.sizing import repartition_small_input
from feedmill.sources.scratch import staged, stage_with_metric
from feedmill.store.current import get_current_comments, current_posts

# BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
SATURATION, LENGTH_PENALTY = 1.2, 0.75

# Scores that are equal when rounded to this many decimal places are tied.
DECIMALS = 6

TIERS_PER_UNIT = 8
_ROUNDING_MARGIN = 2 * 10**-DECIMALS


def build_search_corpus(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``kind``, ``record_id`` and ``content`` for the current posts and comments."""
    post_docs = current_posts(posts, "content").selectExpr("'post'", "*")
    comment_docs = get_current_comments(comments, "content").selectExpr(
        "'comment'", "*"
    )
    return post_docs.union(comment_docs).toDF("kind", "record_id", "content")


def search(
    corpus: DataFrame, phrases: DataFrame | Sequence[str], hits: int = 10
) -> DataFrame:
    """Return the top ``hits`` documents for each phrase, among those that share a term with it.

    ``corpus`` is the output of ``build_search_corpus``. ``phrases`` is a list or a single-column
    DataFrame. ASCII letters match case-insensitively; nothing else is normalised. Documents and
    phrases shorter than two characters have no terms and are ignored. Returns ``phrase``,
    ``place``, ``kind``, ``record_id`` and ``score``; ties are broken by kind, then by id.
    """
    if hits < 1:
        raise ValueError(f"a search needs at least one hit, not {hits}")
    if not isinstance(phrases, DataFrame):
        phrase_table = pa.table({"phrase": pa.array(phrases, pa.string())})
        phrases = corpus.sparkSession.createDataFrame(phrase_table)
    query_terms = F.explode(
        F.array_distinct(_extract_bigrams(_lowercase_ascii("phrase")))
    ).alias("term")
    asked = staged(
        phrases.toDF("phrase").distinct().select("phrase", query_terms), "phrase-terms"
    )

    records, (doc_count, mean_length) = _prepare_corpus(corpus)
    vectors = staged(
        _build_term_vectors(records, asked, mean_length or 1.0), "text-vectors"
    )
    asked = staged(
        lookup(asked, _compute_term_stats(vectors, doc_count), ["term"]),
        "weighed-terms",
    )
    top_postings = top_n_per_group(
        _build_postings(vectors), ["term"], ["lack", "text_id"], hits, "turn"
    )
    seeds = lookup(
        asked.select("phrase", "term"), top_postings.select("term", "text_id"), ["term"]
    )
    seeds = _score_candidates(seeds, asked.withColumn("bar", F.lit(0.0)), vectors)
    thresholds = staged(_compute_score_thresholds(seeds, hits), "search-bars")

    asked = asked.join(thresholds, "phrase")
    scored = staged(
        _score_candidates(candidates(asked, vectors), asked, vectors), "search-hits"
    )
    hit_records = bloom_filter_rows(records.drop("wording"), scored, ["text_id"])
    hit_records = top_n_per_group(
        hit_records, ["text_id"], ["kind", "record_id"], hits, "turn"
    )
    matches = lookup(scored, hit_records, ["text_id"]).withColumn(
        "lack", -F.round("score", DECIMALS)
    )
    ranked = top_n_per_group(
        matches, ["phrase"], ["lack", "kind", "record_id"], hits, "place"
    )
    return ranked.select("phrase", "place", "kind", "record_id", "score")


def candidates(asked: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return a superset of the (``phrase``, ``text_id``) pairs that meet the threshold ``bar``."""
    rarest_first = Window.partitionBy("phrase").orderBy(F.desc("idf"), "term")
    remaining_terms = rarest_first.rowsBetween(1, Window.unboundedFollowing)
    term_bounds = (
        asked.withColumn(
            "later_gain", F.zeroifnull(F.sum(F.expr("idf * top")).over(remaining_terms))
        )
        .withColumn("later_idf", F.zeroifnull(F.sum("idf").over(remaining_terms)))
        .withColumn("least", F.expr("greatest((bar - later_gain) / idf, 0)"))
        .filter("least <= top")
        .withColumn(
            "tier",
            F.explode(F.sequence(_quantize_weight("least"), _quantize_weight("top"))),
        )
    )
    term_bounds = staged(term_bounds, "search-needs")
    join_keys = ["term", "tier"]
    postings = bloom_filter_rows(
        _build_postings(vectors).withColumn("tier", _quantize_weight("weight")),
        term_bounds,
        join_keys,
    )
    can_reach_threshold = (
        "idf * weight + least(later_gain, later_idf * heaviest) >= bar"
    )
    return (
        lookup(postings, term_bounds, join_keys)
        .filter(can_reach_threshold)
        .select("phrase", "text_id")
    )


def _lowercase_ascii(name: str) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _extract_bigrams(text: Column) -> Column:
    return extract_all_matches(text, "(?s)(?=(..)).")


def _quantize_weight(weight: str) -> Column:
    return F.floor(F.col(weight) * TIERS_PER_UNIT)


def _prepare_corpus(corpus: DataFrame) -> tuple[DataFrame, tuple[int, float | None]]:
    """Return the documents with a content hash as ``text_id``, plus their count and mean length."""
    normalised = corpus.filter(F.length("content") > 1).withColumn(
        "wording", _lowercase_ascii("content")
    )
    records = normalised.selectExpr(
        "kind", "record_id", "wording", "unhex(md5(wording)) AS text_id"
    )
    corpus_stats = F.array(F.count("*"), F.avg(F.length("wording") - 1))
    return stage_with_metric(records, "texts", corpus_stats)


def _build_term_vectors(
    records: DataFrame, asked: DataFrame, mean_length: float
) -> DataFrame:
    """Return each distinct document's record count (``copies``) and query term ``weights``."""
    # Grouping by text_id alone lets both aggregations below run without another shuffle.
    unique_docs = (
        repartition_small_input(records, "text_id")
        .groupBy("text_id")
        .agg(F.any_value("wording").alias("wording"), F.count("*").alias("copies"))
    )
    length = F.length("wording") - 1
    term = F.explode(_extract_bigrams(F.col("wording")))
    occurrences = unique_docs.select(
        "text_id", "copies", length.alias("length"), term.alias("term")
    )
    term_freqs = (
        bloom_filter_rows(occurrences, asked, ["term"])
        .groupBy(*occurrences.columns)
        .count()
    )
    length_norm = SATURATION * (
        1 - LENGTH_PENALTY + LENGTH_PENALTY * F.col("length") / mean_length
    )
    weight = (SATURATION + 1) * F.col("count") / (F.col("count") + length_norm)
    weights = F.map_from_entries(F.collect_list(F.struct("term", weight)))
    return term_freqs.groupBy("text_id", "copies").agg(weights.alias("weights"))


def _build_postings(vectors: DataFrame) -> DataFrame:
    with_max_weight = vectors.withColumn(
        "heaviest", F.array_max(F.map_values("weights"))
    )
    postings = with_max_weight.select(
        "*", F.explode("weights").alias("term", "weight")
    ).drop("weights")
    return postings.withColumn("lack", -F.col("weight"))


def _compute_term_stats(vectors: DataFrame, doc_count: float) -> DataFrame:
    """Compute each term's ``idf`` and its maximum weight in any document (``top``)."""
    doc_freq = F.sum("copies")
    idf = F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        _build_postings(vectors)
        .groupBy("term")
        .agg(idf.alias("idf"), F.max("weight").alias("top"))
    )


def _score_candidates(
    pairs: DataFrame, asked: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute each distinct pair's full ``score``, keeping those that meet the threshold ``bar``."""
    pairs = staged(pairs.select("phrase", "text_id").distinct(), "search-pairs")
    terms = F.sort_array(F.collect_list(F.struct("term", "idf"))).alias("terms")
    phrases = asked.groupBy("phrase", "bar").agg(terms)
    with_terms = lookup(
        repartition_small_input(pairs, "phrase", "text_id"), phrases, ["phrase"]
    )
    sizes = pairs.groupBy("text_id").count()
    with_vectors = lookup(
        with_terms,
        bloom_filter_rows(vectors, pairs, ["text_id"]),
        ["text_id"],
        sizes=sizes,
    )

    def add_term_score(acc: Column, entry: Column) -> Column:
        return acc + entry["idf"] * F.zeroifnull(
            F.try_element_at("weights", entry["term"])
        )

    scored = with_columns_no_pushdown(
        with_vectors, {"score": F.aggregate("terms", F.lit(0.0), add_term_score)}
    )
    return scored.filter("score >= bar").select("phrase", "text_id", "copies", "score")


def _compute_score_thresholds(seeds: DataFrame, hits: int) -> DataFrame:
    """Return a lower bound on the score of each phrase's last hit, or 0 if it has too few seeds."""
    running_count = F.sum("copies").over(
        Window.partitionBy("phrase").orderBy(F.desc("score"))
    )
    lower_bounds = seeds.select(
        "phrase", F.when(running_count >= hits, F.col("score")).alias("score")
    )
    return lower_bounds.groupBy("phrase").agg(
        F.zeroifnull(F.max("score") - _ROUNDING_MARGIN).alias("bar")
    )
