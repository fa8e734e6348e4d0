"""Predefined reports over a corpus folder (see ``tables``), each with one output row per input row.

Reports that can be expressed in SQL have a DuckDB reference query, which the tests compare against.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.decontamination import contamination
from earshot.llm.exact_dedup import find_exact_duplicates
from earshot.llm.language import fit_language_model, identify_languages
from earshot.llm.line_dedup import drop_repeated_lines
from earshot.llm.mixing import assign_round_robin_weights, plan_mix
from earshot.llm.near_dedup import Similarity, find_near_duplicates
from earshot.llm.tables import read_corpus_table
from earshot.llm.tokens import count_tokens
from earshot.llm.toxicity import fit_toxicity_model, score_toxicity
from earshot.llm.urls import UrlRule, judge_urls

NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, percent=85)
CONTEXT_TOKENS = 512
SITE_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate documents: at least 85% Jaccard similarity over three-word shingles."""
    return find_near_duplicates(_read_texts(spark, folder), NEAR_DUPLICATE_SIMILARITY)


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), tokens AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM tokens WINDOW onward AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic. One fifth of the labels is held out for evaluation."""
    docs = _read_texts(spark, folder)
    is_held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.size("matches").cast("bigint").alias("n_matches"),
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_corpus_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def url_verdict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's allow or block verdict and the matching site rule. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, map(UrlRule.parse, SITE_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), split AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM split LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    token_counts = count_tokens(_read_texts(spark, folder)).drop("text")
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(_read_texts(spark, folder), keep_largest=True)


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the number of items it matches."""
    overlaps = contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS w FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS w FROM benchmark
), phrases AS (
    SELECT item_id, least(len(w), 13) AS n, array_to_string(w[i:i + 12], ' ') AS phrase
    FROM items, unnest(generate_series(1, greatest(len(w) - 12, 1))) AS starts(i) WHERE len(w) > 0
), tokens AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs
), runs AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS w
    FROM tokens
), cut AS (
    SELECT doc_id, i, array_to_string(w[:n], ' ') AS phrase FROM runs, (SELECT DISTINCT n FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + n)) AS place FROM cut JOIN phrases USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= len(w) AS contaminated
FROM docs JOIN totals USING (doc_id)
"""


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of boilerplate lines dropped from each document and a hash of the remaining text."""
    cleaned_docs = drop_repeated_lines(_read_texts(spark, folder))
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i FROM split)
), owners AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(holder <> doc_id, false) AS lost FROM keyed LEFT JOIN owners USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language. One third of the labels is held out for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _is_in_fold(1, 3)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.size("languages").cast("bigint").alias("n_languages"),
    )
