"""Positional inverted index over a corpus, with phrase and proximity search.

A word is a run of digits, letters a to z and non-ASCII characters, after lowercasing A to Z.
Positions are zero-based word offsets. A null text has no words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import ascii_lower, coalesce_text, uses_columns
from earshot.operators.skew import broadcast_if_small, join_lookup_table
from earshot.session import materialize
from earshot.sources.sinks import write_new

# Java regex checks listed characters with a single table lookup, but checks ranges sequentially.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
N_PROBE_TERMS = 3


def tokenize_words(text: Column | str) -> Column:
    """Split a text into an ordered array of ASCII-lowercased words."""
    return _split_words(ascii_lower(text))


def count_words(text: Column | str) -> Column:
    """Return the number of words in a text."""
    return F.size(_split_words(text)).cast("bigint")


def _split_words(text: Column | str) -> Column:
    return F.array_remove(F.split(coalesce_text(text), SEPARATOR_PATTERN), "")


def write_postings(docs: DataFrame, path: str) -> DataFrame:
    """Write ``(term, doc_id, position)`` for every word in a corpus; a term is a word's 64-bit hash.

    Each task writes one segment, sorted by term. There is no shuffle, and the posting list of a very
    frequent word is spread across all segments.
    """
    tokens = docs.select(
        "doc_id", F.posexplode(_split_words("text")).alias("position", "word")
    )
    # Lowercase per word so that only words with non-ASCII characters take the slow path.
    postings = tokens.select(
        F.xxhash64(ascii_lower("word")).alias("term"), "doc_id", "position"
    )
    return write_new(postings.sortWithinPartitions("term"), path)


@uses_columns("doc_id", "text")
def find_phrases(
    docs: DataFrame, postings: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Add ``matches`` to the indexed ``docs``: one ``(words, tag, spans)`` per matching phrase.

    ``phrases`` has one row per distinct ``words`` array, with an arbitrary ``tag``. A span runs from
    position ``start`` (inclusive) to ``end`` (exclusive). It contains the phrase's words in order, with
    at most ``slop`` other words between them, so 0 means an exact match. Overlapping spans are all reported.

    Candidate positions come from the index and are verified against each row's text, so hash collisions
    and null or duplicate ids cannot cause false positives. As long as the candidate ids are small
    enough to broadcast, only the candidate rows' texts are shuffled.
    """
    phrase_probes = materialize(_add_probes(phrases.select("words", "tag"), postings))
    probe_hits = join_lookup_table(
        _intersect_postings(postings, phrase_probes, slop), phrase_probes, "probe_id"
    )
    starts = F.transform(
        "anchors", lambda anchor: anchor - F.col("anchor_offset")
    ).alias("starts")
    candidate_phrases = F.collect_list(F.struct("words", "tag", starts)).alias(
        "proposed"
    )
    candidates = materialize(
        probe_hits.groupBy("doc_id").agg(candidate_phrases), drop_shuffles=True
    )
    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    candidate_docs, unmatched_docs = (
        join_lookup_table(docs, candidate_ids, "doc_id", how)
        for how in ("left_semi", "left_anti")
    )

    # Exploding a single-element array stops Spark from re-tokenizing the text at every reference.
    tokens = F.explode(F.array(tokenize_words("text"))).alias("tokens")
    tokenized_docs = join_lookup_table(
        candidate_docs, candidates.hint("merge"), "doc_id"
    ).select("*", tokens)
    verified_phrases = F.transform(
        "proposed", lambda phrase: _verify_phrase_match(F.col("tokens"), phrase, slop)
    )
    matches = F.array_sort(
        F.filter(verified_phrases, lambda phrase: F.size(phrase.spans) > 0)
    )
    verified_docs = tokenized_docs.select(
        *docs.columns, F.explode(F.array(matches)).alias("matches")
    )
    return verified_docs.unionByName(unmatched_docs.withColumn("matches", F.array()))


def _filter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep rows whose ``term`` is in ``terms``. If the terms are broadcast, Spark filters before aggregating."""
    return df.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _add_probes(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Add a ``probe`` to each phrase: its rarest terms and their offsets from the rarest one.

    Overlapping phrases usually share a probe, which is then looked up only once. Phrases containing
    a word that is not in the corpus are dropped.
    """
    keyed_phrases = materialize(
        phrases.withColumn("phrase_id", F.md5(F.to_json("words")))
    )
    words = keyed_phrases.select(
        "phrase_id", F.posexplode("words").alias("offset", "word")
    )
    terms = words.withColumn("term", F.xxhash64("word"))
    term_counts = join_lookup_table(
        terms, _filter_by_terms(postings.groupBy("term").count(), terms), "term", "left"
    )
    term_entry = F.struct(
        F.coalesce("count", F.lit(0)).alias("frequency"), "offset", "term"
    )
    rarest_terms = term_counts.groupBy("phrase_id").agg(
        F.slice(F.sort_array(F.collect_list(term_entry)), 1, N_PROBE_TERMS).alias(
            "rarest"
        )
    )
    anchor = F.col("rarest")[0]
    probe = F.transform(
        "rarest",
        lambda entry: F.struct(
            entry.term.alias("term"), (entry.offset - anchor.offset).alias("shift")
        ),
    )
    return keyed_phrases.join(
        rarest_terms.filter(anchor.frequency > 0), "phrase_id"
    ).select(
        "words",
        "tag",
        probe.alias("probe"),
        F.xxhash64(probe).alias("probe_id"),
        anchor.offset.alias("anchor_offset"),
    )


def _intersect_postings(
    postings: DataFrame, phrase_probes: DataFrame, slop: int
) -> DataFrame:
    """Intersect each probe's shifted posting lists and return ``(probe_id, doc_id, anchors)``.

    Postings are prefiltered by the probes' distinct terms, a far smaller set than the probes. So when
    the probes are too large to broadcast, only the posting lists of their rare terms are shuffled.
    """
    probes = phrase_probes.select(
        "probe_id", "probe", F.size("probe").alias("n_lists")
    ).distinct()
    probe_terms = probes.select(
        "probe_id", "n_lists", F.posexplode("probe")
    ).selectExpr(
        "probe_id", "n_lists", "col.term", "col.shift", "shiftleft(1, pos) AS list_bit"
    )
    shifted_position = F.col("position") - F.col("shift")
    anchor = (
        F.explode(F.sequence(shifted_position - slop, shifted_position))
        if slop
        else shifted_position
    )
    term_hits = join_lookup_table(
        _filter_by_terms(postings, probe_terms), broadcast_if_small(probe_terms), "term"
    ).withColumn("anchor", anchor)
    hit_masks = term_hits.groupBy("probe_id", "n_lists", "doc_id", "anchor").agg(
        F.bit_or("list_bit").alias("lists")
    )
    full_matches = hit_masks.filter(F.bit_count("lists") == F.col("n_lists"))
    return full_matches.groupBy("probe_id", "doc_id").agg(
        F.sort_array(F.collect_set("anchor")).alias("anchors")
    )


def _verify_phrase_match(tokens: Column, phrase: Column, slop: int) -> Column:
    """Replace a candidate phrase's ``starts`` with the ``spans`` that actually match there."""
    length = F.size(phrase.words)

    def find_exact_end(start: Column) -> Column:
        return F.when(
            F.slice(tokens, start + 1, length) == phrase.words, start + length
        )

    def find_nearest_end(start: Column) -> Column:
        def advance(cursor: Column, word: Column) -> Column:
            window = F.slice(tokens, cursor + 1, start + length + slop - cursor)
            return cursor + F.when(
                F.array_contains(window, word),
                F.array_position(window, word).cast("int"),
            )

        return F.aggregate(phrase.words, start, advance)

    find_end = find_nearest_end if slop else find_exact_end
    starts = F.filter(
        phrase.starts, lambda start: F.get(tokens, start) == phrase.words[0]
    )
    spans = F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), find_end(start).alias("end")),
    )
    return phrase.withField(
        "spans", F.filter(spans, lambda span: span.end.isNotNull())
    ).dropFields("starts")
