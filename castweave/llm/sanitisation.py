"""Information-theoretic sanitisation of personal data (PII), using only DataFrame functions.

Masking an identifier is not enough if it can be inferred from the surrounding words. Each identifier
is a protected entity c with information content IC(c) = -log p(c). A term t discloses the fraction
PMI(c, t) / IC(c) of that information, which is 1 if the term only ever occurs near c. Probabilities
are estimated over the whole corpus. A term that reaches the disclosure threshold is generalised to a
prefix (its stem), or redacted if the stem also reaches the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    format_string,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    upper,
    when,
)

from castweave.llm.corpus import select_keyed_texts
from castweave.llm.expressions import extract_matches
from castweave.llm.identifiers import find_identifier_spans, replace_spans, span
from castweave.plans.snapshots import table_snapshot

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for disclosure scoring. A term is masked if it discloses at least `threshold` of any entity.

    A term and an entity co-occur in a document if they are at most `context` terms apart, and every
    such pair is scored. `smoothing` adds pseudo-documents that contain the term, and contain the entity
    only at its base rate, so rare co-occurrences score lower than frequent ones. The default is small
    because a name that appears only once, next to an identifier, must still be masked. A generalised
    term keeps its first `stem_length` characters.
    """

    threshold: float = 0.95
    context: int = 20
    smoothing: float = 0.1
    stem_length: int = 3

    def stem(self, term: Column) -> Column:
        return concat(substring(term, 1, self.stem_length), lit("*"))


def sanitise(
    documents: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Mask identifiers and the terms that reveal them, returning `doc_id`, `text` and `spans` for each row.

    Each span has a `kind`, `start`, `end` and replacement `value`. Identifier spans come first, sorted
    by kind and start, and are replaced with placeholders such as `[EMAIL]`. Revealing terms follow, with
    kind `term`. They are masked everywhere, including in documents without identifiers, which they could
    otherwise link to one. Offsets are code points in the input text, with exclusive ends.
    Null text becomes empty. Duplicate rows count as separate copies and get identical results.
    """
    texts = select_keyed_texts(documents)
    # The explode blocks predicate pushdown, which would repeat the identifier search in each filter below.
    scanned_docs = texts.withColumn(
        "identifiers", explode(array(find_identifier_spans(col("text"))))
    )
    sensitive_docs = table_snapshot(scanned_docs.filter("size(identifiers) > 0")).frame
    tokens = table_snapshot(_extract_tokens(sensitive_docs, config)).frame
    term_scores = find_revealing_terms(texts, tokens, config)
    term_flags = table_snapshot(
        term_scores.groupBy("term").agg(bool_and("stands_apart").alias("stands_apart"))
    )
    revealing_terms = term_flags.for_join().select("term")
    clean_docs = scanned_docs.filter("size(identifiers) = 0")

    # A term that always co-occurs with the same entity cannot be in a document without identifiers, so skip it here.
    standalone_terms = table_snapshot(
        term_flags.frame.filter("stands_apart AND NOT endswith(term, '*')").select(
            "term"
        )
    )
    if standalone_terms.rows:
        doc_terms = texts.select("doc_key", explode(_distinct_terms()).alias("term"))
        matched_keys = table_snapshot(
            doc_terms.join(standalone_terms.for_join(), "term", "semi")
            .select("doc_key")
            .distinct()
        ).for_join()
        matched_docs = table_snapshot(
            clean_docs.join(matched_keys, "doc_key", "semi")
        ).frame
        sensitive_docs = sensitive_docs.union(matched_docs)
        tokens = tokens.union(_extract_tokens(matched_docs, config))
        clean_docs = clean_docs.join(matched_keys, "doc_key", "anti")

    stem_redactions = revealing_terms.select(
        col("term").alias("stem"), lit(REDACTION_PLACEHOLDER).alias("removal")
    )
    tokens_to_mask = tokens.join(revealing_terms, "term").withColumn(
        "stem", config.stem(col("term"))
    )
    tokens_to_mask = tokens_to_mask.join(stem_redactions, "stem", "left")
    replacement = when(
        length("term") > config.stem_length, coalesce("removal", "stem")
    ).otherwise(REDACTION_PLACEHOLDER)
    term_span = span(lit(TERM_KIND), col("start"), col("end"), replacement)
    term_spans_by_doc = tokens_to_mask.groupBy("doc_key").agg(
        sort_array(collect_list(term_span)).alias("terms")
    )

    identifier_spans = transform(
        "identifiers",
        lambda identifier: identifier.withField(
            "value", format_string("[%s]", upper(identifier.kind))
        ),
    )
    spans = concat(identifier_spans, coalesce("terms", array()))
    docs_with_spans = sensitive_docs.join(
        term_spans_by_doc, "doc_key", "left"
    ).withColumn("spans", spans)
    sanitised_docs = docs_with_spans.select(
        "doc_key.doc_id",
        replace_spans(col("text"), col("spans")).alias("text"),
        "spans",
    )
    return sanitised_docs.union(
        clean_docs.select("doc_key.doc_id", "text", "identifiers")
    )


def _distinct_terms() -> Column:
    """Return the distinct terms in `text`, lower-cased individually to match `_extract_tokens`."""
    return array_distinct(transform(extract_matches(col("text"), TERM_PATTERN), lower))


def _extract_tokens(sensitive_docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return one row per `entity` mention and per `term` outside a mention.

    Each row has its `doc_key`, `start` and `end`, and the `nearby` entities in its context window.
    """
    unique_docs = sensitive_docs.groupBy("doc_key").agg(
        count("*").alias("copies"),
        first("text").alias("text"),
        first("identifiers").alias("identifiers"),
    )
    gap_term_pairs = arrays_zip(
        split("text", TERM_PATTERN).alias("gap"),
        extract_matches(col("text"), TERM_PATTERN).alias("term"),
    )
    term_order_window = Window.partitionBy("doc_key").orderBy("turn")
    terms = (
        unique_docs.select(
            "doc_key", "copies", posexplode(gap_term_pairs).alias("turn", "piece")
        )
        .filter("piece.term IS NOT NULL")
        .withColumn(
            "end",
            F.sum(length("piece.gap") + length("piece.term"))
            .over(term_order_window)
            .cast("int"),
        )
        .selectExpr(
            "doc_key",
            "copies",
            "end - length(piece.term) AS start",
            "end",
            "lower(piece.term) AS term",
        )
    )
    normalised_value_sql = "if(kind IN ('card', 'phone'), regexp_replace(value, '[^0-9]', ''), lower(value))"
    mentions = unique_docs.select(
        "doc_key", "copies", inline("identifiers")
    ).selectExpr(
        "doc_key",
        "copies",
        "start",
        "end",
        f"concat(kind, ':', {normalised_value_sql}) AS entity",
    )
    offset_window = Window.partitionBy("doc_key").orderBy(
        "start", col("entity").asc_nulls_last()
    )
    max_entity_end = F.max(when(col("entity").isNotNull(), col("end"))).over(
        offset_window
    )
    tokens = (
        terms.unionByName(mentions, allowMissingColumns=True)
        .withColumn("covered_to", max_entity_end)
        .filter("entity IS NOT NULL OR end > coalesce(covered_to, 0)")
    )
    nearby_entities = collect_set("entity").over(
        offset_window.rowsBetween(-config.context, config.context)
    )
    return tokens.select(
        "doc_key",
        "copies",
        "start",
        "end",
        "entity",
        "term",
        nearby_entities.alias("nearby"),
    )


def find_revealing_terms(
    texts: DataFrame, tokens: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return each `term` or stem that reveals an `entity`, with its disclosure score in `discloses`.

    `stands_apart` is true if some document contains the term without that entity nearby.
    """
    term_and_stem = explode(array("term", config.stem(col("term")))).alias("term")
    cooccurrences = tokens.filter("term IS NOT NULL").select(
        "doc_key", "copies", "term", explode("nearby").alias("entity")
    )
    doc_pairs = cooccurrences.select(
        "doc_key", "copies", "entity", term_and_stem
    ).distinct()
    pair_counts = table_snapshot(
        doc_pairs.groupBy("entity", "term").agg(F.sum("copies").alias("with_both"))
    ).frame

    mentions = (
        tokens.filter("entity IS NOT NULL")
        .select("entity", "doc_key", "copies")
        .distinct()
    )
    entity_counts = table_snapshot(
        mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    )
    term_counts = table_snapshot(
        _count_document_frequencies(
            texts, pair_counts.select("term").distinct(), config
        )
    )
    joined_counts = pair_counts.join(entity_counts.for_join(), "entity").join(
        term_counts.for_join(), "term", "left"
    )

    entity_probability = col("with_entity") / texts.count()
    smoothed_pair_count = col("with_both") + config.smoothing * entity_probability
    smoothed_term_count = greatest("with_term", "with_both") + config.smoothing
    information_content = -log(entity_probability)
    pmi = information_content + log(smoothed_pair_count / smoothed_term_count)
    occurs_without_entity = expr("with_term > with_both AS stands_apart")
    term_scores = joined_counts.select(
        "term",
        "entity",
        try_divide(pmi, information_content).alias("discloses"),
        occurs_without_entity,
    )
    return term_scores.filter(col("discloses") >= config.threshold)


def _count_document_frequencies(
    texts: DataFrame, candidate_terms: DataFrame, config: DisclosureConfig
) -> DataFrame:
    """Return the corpus-wide document frequency of each candidate `term` or stem."""
    terms = texts.select(_distinct_terms().alias("terms"))
    stems = array_distinct(transform("terms", config.stem))
    terms_and_stems = terms.select(explode(concat("terms", stems)).alias("term"))
    candidate_terms = table_snapshot(candidate_terms)
    if candidate_terms.is_small:
        terms_and_stems = terms_and_stems.join(
            candidate_terms.for_join(), "term", "semi"
        )
    return (
        terms_and_stems.groupBy("term")
        .agg(count("*").alias("with_term"))
        .join(candidate_terms.for_join(), "term", "semi")
    )
