"""Information-theoretic sanitisation: redact personal identifiers (PII) and the terms that could disclose them.

Masking an address is not enough if a rare surname next to it identifies the same person. The identifiers in a corpus
are the protected entities. An entity c has information content -log p(c), of which a term t discloses their pointwise
mutual information, log p(c, t) / (p(c) p(t)). A term that discloses too large a fraction is generalised, or removed if
its generalisation would still disclose too much (Sánchez and Batet, "C-sanitized", 2016).

Probabilities are relative document frequencies, and a term co-occurs with an entity when both appear anywhere in the
same document. Only built-in Spark operations are used, and documents without an identifier are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    regexp_replace,
    repeat,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from forecourt.llm.expressions import bind
from forecourt.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
    unpack_row,
    pack_row,
)
from forecourt.llm.identifiers import (
    DETECTORS,
    TERM_CHARACTERS,
    Detector,
    find_identifiers,
    labelled_span,
)
from forecourt.llm.spans import find_matches, replace_spans, with_excerpts

TERM_KIND = "term"
# A term is part of a duplicated passage if the n-gram of this length that ends or starts at it is identical.
PASSAGE_TERMS = 6

_TERM = f"[{TERM_CHARACTERS}]+"
_BETWEEN_TERMS = f"[^{TERM_CHARACTERS}]+"


def truncate_term(term: Column) -> Column:
    """Generalise a term to its prefix, such as a name's first letters or a postal code's area. Needs no ontology."""
    return concat(left(term, least(lit(2), length(term) - 1)), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Identifier detectors and disclosure thresholds used for sanitisation.

    A term must disclose less than `max_disclosure` of an entity's information content. A single co-occurrence would
    make any rare word look revealing, so the two must co-occur in at least `min_evidence` documents. Duplicates count
    once: these are documents that match both within `context_chars` of the entity and in a passage containing the term.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    context_chars: int = 120
    min_evidence: int = 2
    generalise: Callable[[Column], Column] = truncate_term


def mark_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add `spans` (kind, start, end, replacement) to `docs` (doc_id, text), replacing any column of that name.

    Spans are sorted and cover every identifier, plus every occurrence of a term that reveals an identifier in the same
    document. Null and empty texts have no spans, long texts are scanned in full, and invalid UTF-8 is treated as
    U+FFFD. Spans with the same start follow detector order. Every row is counted and gets its own result, regardless
    of its doc_id. Empty input produces empty output.
    """
    return unpack_row(_compute_spans(docs, policy), spans=col("spans"))


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans that `mark_personal_data` finds in `text`, replacing identifiers with their kind, e.g. [EMAIL].

    Other columns are unchanged, as are null texts and texts without an identifier.
    """
    redacted = replace_spans(
        _valid_utf8_text(), col("spans"), lambda span, _: span["replacement"]
    )
    return unpack_row(
        _compute_spans(docs, policy),
        text=when(size("spans") > 0, redacted).otherwise(col("row.text")),
    )


def _compute_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    identifiers = bind(
        _valid_utf8_text(), lambda text: find_identifiers(text, policy.detectors)
    )
    scanned_docs = docs.select(pack_row(), *document_key(text_or_empty())).withColumn(
        "found", identifiers
    )
    numbered_docs = scanned_docs.filter(size("found") > 0).withColumn(
        "row_number", monotonically_increasing_id()
    )
    pii_docs = _with_masked_text(checkpoint_and_free_shuffle(numbered_docs))

    mentions = checkpoint_and_free_shuffle(
        _extract_mentions(pii_docs, policy.context_chars)
    )
    revealing_terms = checkpoint_and_free_shuffle(
        _find_revealing_terms(
            pii_docs,
            mentions,
            _count_terms(_with_masked_text(scanned_docs)),
            docs.count(),
            policy,
        )
    )
    marked_docs = pii_docs.join(
        _build_replacement_maps(pii_docs, mentions, revealing_terms),
        DOCUMENT_KEY,
        "left",
    )
    marked_docs = marked_docs.select(
        "row", _all_spans(len(policy.detectors)).alias("spans")
    )
    return marked_docs.union(
        scanned_docs.filter(size("found") == 0).select("row", array())
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty("row.text"))


def _with_masked_text(docs: DataFrame) -> DataFrame:
    """Add `rest`: the text with identifiers overwritten by spaces, so that their parts are not treated as terms."""
    return docs.withColumn(
        "rest",
        replace_spans(
            _valid_utf8_text(), col("found"), lambda _, n: repeat(lit(" "), n)
        ),
    )


def _terms() -> Column:
    return split(lower("rest"), _BETWEEN_TERMS)


def _explode_distinct_terms() -> Column:
    return explode(array_distinct(_terms())).alias("term")


def _extract_mentions(pii_docs: DataFrame, context_chars: int) -> DataFrame:
    """Return one row per document and `entity`, with a `context` hash of the terms around all its occurrences."""

    def build_mention(
        excerpt: Callable[[Column, Column], Column], span: Column
    ) -> Column:
        context = excerpt(
            greatest(span["start"] - context_chars, lit(0)),
            span["end"] + context_chars + 2,
        )
        # Drop the first and last elements, which are either empty or truncated by the context window.
        whole_terms = bind(
            split(lower(context), _BETWEEN_TERMS),
            lambda parts: F.slice(parts, 2, size(parts) - 2),
        )
        normalised_value = regexp_replace(
            lower(span["value"]), r"(?<=[0-9])[ ()-]++(?=[0-9])", ""
        )
        entity = concat_ws(":", span["kind"], normalised_value)
        return struct(
            entity.alias("entity"),
            xxhash64(array_distinct(whole_terms)).alias("context"),
        )

    def build_mentions(spans: Column) -> Column:
        padded = concat(lit(" "), col("rest"), lit(" "))
        return with_excerpts(
            padded,
            lambda excerpt: transform(spans, lambda span: build_mention(excerpt, span)),
        )

    occurrences = pii_docs.select(
        *DOCUMENT_KEY, "row_number", inline(bind(col("found"), build_mentions))
    )
    return occurrences.groupBy(*DOCUMENT_KEY, "row_number", "entity").agg(
        _hash_distinct_values("context")
    )


def _extract_document_terms(pii_docs: DataFrame) -> DataFrame:
    """Return one row per document and `term`, with hashes of the passages `before` and `after` all its occurrences."""

    def build_occurrences(terms: Column) -> Column:
        def hash_passage(start: Column) -> Column:
            clamped_start = greatest(least(start, size(terms) - PASSAGE_TERMS), lit(0))
            return xxhash64(F.slice(terms, clamped_start + 1, PASSAGE_TERMS))

        def build_occurrence(term: Column, index: Column) -> Column:
            before = hash_passage(index + 1 - PASSAGE_TERMS)
            after = hash_passage(index)
            return struct(
                term.alias("term"), before.alias("before"), after.alias("after")
            )

        return transform(terms, build_occurrence)

    occurrences = pii_docs.select(
        "row_number", inline(bind(array_remove(_terms(), ""), build_occurrences))
    )
    return occurrences.groupBy("row_number", "term").agg(
        _hash_distinct_values("before"), _hash_distinct_values("after")
    )


def _hash_distinct_values(column: str) -> Column:
    return xxhash64(sort_array(collect_set(column))).alias(column)


def _count_terms(masked_docs: DataFrame) -> DataFrame:
    counts = (
        masked_docs.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    return checkpoint_and_free_shuffle(counts.filter(col("term") != ""))


def _find_revealing_terms(
    pii_docs: DataFrame,
    mentions: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return (entity, term, replacement) for each pair that reaches the disclosure threshold."""
    information = log(n_docs / col("n_entity"))
    threshold = policy.max_disclosure * information

    def reaches_threshold(count_col: str) -> Column:
        return information + log(col(count_col) / col("n_term")) >= threshold

    # Prune only pairs that cannot qualify: those whose entity or term is below `min_evidence` on its own, and those
    # whose term is too common to disclose the entity even if it appeared in all of the entity's documents.
    by_entity = mentions.groupBy("entity")
    entity_counts = by_entity.agg(
        count("*").alias("n_entity"), count_distinct("variant").alias("n_texts")
    )
    entities = checkpoint_and_free_shuffle(
        entity_counts.filter(
            (col("n_texts") >= policy.min_evidence) & (information > 0)
        )
    )
    candidate_mentions = checkpoint_and_free_shuffle(
        mentions.join(entities, "entity").select(
            "row_number", "entity", "n_entity", "context"
        )
    )
    terms = _extract_document_terms(
        pii_docs.join(candidate_mentions, "row_number", "left_semi")
    )
    terms = terms.join(term_counts.filter(col("n_term") >= policy.min_evidence), "term")
    pairs = terms.join(candidate_mentions, "row_number").filter(
        reaches_threshold("n_entity")
    )

    n_contexts = least(
        count_distinct("context", "before"), count_distinct("context", "after")
    )
    cooccurrences = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(
        count("*").alias("n_both"), n_contexts.alias("n_contexts")
    )
    revealing_pairs = cooccurrences.filter(
        (col("n_contexts") >= policy.min_evidence) & reaches_threshold("n_both")
    )

    # A generalisation discloses at most its own information content, and is at least as frequent as any term it covers.
    broader_term = policy.generalise(col("term")).alias("broader")
    broader_counts = checkpoint_and_free_shuffle(
        term_counts.groupBy(broader_term).agg(F.max("n_term").alias("n_broader"))
    )
    replacement = when(
        log(n_docs / col("n_broader")) < threshold, col("broader")
    ).otherwise("")
    generalised_pairs = revealing_pairs.select("*", broader_term).join(
        broader_counts, "broader", "left"
    )
    return generalised_pairs.select("entity", "term", replacement.alias("replacement"))


def _build_replacement_maps(
    pii_docs: DataFrame, mentions: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Build a term-to-replacement map for each document. A term is removed if any entity requires its removal.

    The join key is `term` because a term can reveal only a few entities, while a common entity may be revealed by any
    number of terms.
    """
    term_replacements = (
        pii_docs.select(*DOCUMENT_KEY, _explode_distinct_terms())
        .join(revealing_terms, "term")
        .join(mentions, [*DOCUMENT_KEY, "entity"], "left_semi")
        .groupBy(*DOCUMENT_KEY, "term")
        .agg(F.min("replacement").alias("replacement"))
    )
    entries = collect_list(struct("term", "replacement"))
    return checkpoint_and_free_shuffle(
        term_replacements.groupBy(*DOCUMENT_KEY).agg(
            map_from_entries(entries).alias("replacements")
        )
    )


def _all_spans(term_priority: int) -> Column:
    def mask_identifier(span: Column) -> Column:
        return span.withField("value", concat(lit("["), upper(span["kind"]), lit("]")))

    def to_term_span(match: Column) -> Column:
        return labelled_span(
            match, term_priority, TERM_KIND, col("replacements")[lower(match["value"])]
        )

    def to_output_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*fields, span["value"].alias("replacement"))

    candidate_spans = transform(find_matches(col("rest"), _TERM), to_term_span)
    revealing_spans = F.filter(candidate_spans, lambda span: span["value"].isNotNull())
    term_spans = when(col("replacements").isNotNull(), revealing_spans).otherwise(
        array()
    )
    return transform(
        sort_array(concat(transform("found", mask_identifier), term_spans)),
        to_output_span,
    )
