"""Article-search results as ``(spark, source_dir)`` jobs over the landed
``articles`` listing rows and the stored ``search_queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import vector_index, vectors, word_index, word_vectors
from millrace.operators.table_store import TableStore
from millrace.plans import articles as plans
from millrace.session import work_dir
from millrace.sources import files
from millrace.sources.tables import read_source


def _articles(spark, source_dir):
    return read_source(spark, source_dir, "articles")


def _queries(spark, source_dir):
    return read_source(spark, source_dir, "search_queries")


def _prepared(spark, source_dir):
    return plans.prepare_articles(_articles(spark, source_dir))


def prepare_article_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared articles; the prepared CSV file is written beside the run."""
    prepared = _prepared(spark, source_dir).drop("position")
    files.write_csv(prepared, f"{work_dir(spark, 'articles-prepared')}/prepared_articles")
    return prepared


PREPARE_ARTICLE_TEXT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id, line_no,
       coalesce(title, '') || ' ' || coalesce(subtitle, '') AS text,
       to_json({'title': coalesce(title, '') || ' ' || coalesce(subtitle, '')})::VARCHAR AS metadata
FROM articles
"""


def embed_article_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.embed(_prepared(spark, source_dir)).select("id", "values")


def encode_articles_with_model(spark: SparkSession, source_dir: str, encoder_factory=None) -> DataFrame:
    """Encode with a supplied batch encoder (by default the hashing encoder,
    which needs no model files), 100 texts per call."""
    factory = encoder_factory or plans.hashing_encoder_factory(plans.DIM)
    return plans.encode_with_model(_prepared(spark, source_dir), factory).select("id", "values")


def search_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored query's five best articles, with a short preview of the title."""
    queries = plans.embed_queries(_queries(spark, source_dir))
    return plans.with_preview(plans.search_prepared(_prepared(spark, source_dir), queries))


def export_prepared_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the prepared articles as CSV and read them back."""
    path = f"{work_dir(spark, 'articles-export')}/prepared_articles"
    files.write_csv(_prepared(spark, source_dir).drop("position"), path)
    return files.read_csv_listing(spark, path, plans.PREPARED_SCHEMA)


EXPORT_PREPARED_ARTICLES_SQL = PREPARE_ARTICLE_TEXT_SQL


def upsert_article_vectors(spark: SparkSession, existing: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` vectors into a table holding ``existing`` ones, in one step."""
    store = TableStore(spark, work_dir(spark, "article-vectors"))
    vectors.reset_vector_table(store, "article_vectors")
    vectors.upsert_into(store, "article_vectors", existing, plans.DIM)
    vectors.upsert_into(store, "article_vectors", new, plans.DIM)
    return store.read("article_vectors")


def read_article_listing(spark: SparkSession, listing_path: str) -> DataFrame:
    return plans.read_article_listing(spark, listing_path)


def build_article_search(spark: SparkSession, source_dir: str, listing_path: str) -> DataFrame:
    store = TableStore(spark, work_dir(spark, "article-search"))
    return plans.build_article_search(spark, listing_path, _queries(spark, source_dir), store)


def approx_article_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five good matches per query, without previews.

    Scoring every article in one pass is fast enough that no index is kept, so
    the matches are the exact five.
    """
    return search_articles(spark, source_dir).drop("preview")


def search_articles_with_model(spark: SparkSession, source_dir: str, encoder_factory=None) -> DataFrame:
    """Encode articles and queries with a supplied batch encoder (by default
    the hashing encoder) and return each query's five best articles."""
    factory = encoder_factory or plans.hashing_encoder_factory(plans.DIM)
    table = plans.encode_with_model(_prepared(spark, source_dir), factory)
    queries = vectors.encode_batches(_queries(spark, source_dir).select("query_id", "query_text"), "query_text",
                                     factory, plans.DIM).select("query_id", "values")
    return plans.search(table, queries).drop("title")


def index_article_vectors(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> vector_index.VectorIndex:
    """The stored index over the ``article_vectors`` table, built if ``store`` does not hold it yet."""
    store = store or TableStore(spark, work_dir(spark, "article-index"))
    index = vector_index.VectorIndex(store, "article_index", plans.DIM)
    if not store.exists(index.name):
        index.build(read_source(spark, source_dir, "article_vectors"))
    return index


def approx_dense_search(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Five good matches for every stored query vector, from the index over dense article vectors.

    Pass the same ``store`` again and later searches reuse the index.
    """
    return index_article_vectors(spark, source_dir, store).search(read_source(spark, source_dir, "query_vectors"))


def related_articles(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """For every article the five other articles most similar to it, from the same index."""
    return vector_index.related_rows(index_article_vectors(spark, source_dir, store))


def search_articles_by_words(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each stored query's five articles with the best matching words, from a stored word index.

    Pass the same ``store`` again and later searches reuse the index.
    """
    store = store or TableStore(spark, work_dir(spark, "article-words"))
    if not store.exists("article_words"):
        word_index.build_word_index(store, "article_words", _prepared(spark, source_dir).select(
            "position", F.col("text").alias("title")))
    return word_index.search_words(store, "article_words", _queries(spark, source_dir))


_WORDS = "regexp_extract_all(lower({}), '[\\p{{L}}\\p{{Nd}}]+')"
SEARCH_ARTICLES_BY_WORDS_SQL = f"""
WITH a AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS position,
                  coalesce(title, '') || ' ' || coalesce(subtitle, '') AS title FROM articles),
w AS (SELECT position, {_WORDS.format('title')} AS words FROM a),
p AS (SELECT position, word, count(*) AS f FROM (SELECT position, unnest(words) AS word FROM w) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM p GROUP BY word),
q AS (SELECT DISTINCT query_id, unnest({_WORDS.format('query_text')}) AS word FROM search_queries),
s AS (SELECT query_id, position, round(sum(
        ln(1 + ((SELECT count(*) FROM a) - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * len(words) / (SELECT avg(len(words)) FROM w)))), 6) AS score
      FROM q JOIN p USING (word) JOIN n USING (word) JOIN w USING (position) GROUP BY ALL)
SELECT query_id, rank, CAST(position AS VARCHAR) AS id, score, title FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, position) AS rank FROM s) JOIN a USING (position)
WHERE rank <= 5
"""


def learn_word_vectors(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Learn what words mean from the articles, and encode articles and queries with it.

    Writes ``word_vectors``, which it returns, and the encoded ``article_meanings``
    and ``query_meanings``; a vector index takes these like any model's vectors.
    """
    store = store or TableStore(spark, work_dir(spark, "word-vectors"))
    listed, queries = _prepared(spark, source_dir), _queries(spark, source_dir)
    store.replace("word_vectors", word_vectors.learn_word_vectors(listed, "position", F.col("text"), plans.DIM))
    learned = store.read("word_vectors")
    store.replace("article_meanings", word_vectors.encode_texts(listed, "position", F.col("text"), learned, plans.DIM))
    store.replace("query_meanings", word_vectors.encode_texts(queries, "query_id", F.col("query_text"), learned, plans.DIM))
    return learned
