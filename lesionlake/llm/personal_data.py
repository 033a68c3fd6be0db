"""Information-theoretic PII redaction (based on Sánchez and Batet, 2016), using only Spark SQL functions.

Regular expressions detect the protected entities: email and IP addresses, and card and phone numbers. Masking these is
not enough when a quasi-identifier, such as a nearby name or postcode, still identifies the owner. Corpus statistics
are therefore used to measure how much each term discloses about each entity:

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is the fraction of the entity's information content that the term reveals. Probabilities are relative document
frequencies, and p(entity | term) is smoothed towards p(entity). Every term in a document is scored against every entity
in it, regardless of distance. A term above the threshold is generalised to its prefix, or redacted if the prefix is
also above the threshold, throughout every document that contains the entity.

Any rare word would appear to disclose an entity that is unique to its text, so co-occurrence alone is not sufficient.
The term must also meet one of two conditions. Either it looks like a name in some text with the entity: it contains a
digit, is part of an identifier, or is capitalised other than at the start of an unrelated sentence. Or it co-occurs with
the entity in different contexts, i.e. with different neighbouring terms, which excludes duplicates and near-duplicates.

Documents without a protected entity are unchanged. A null text has no spans and stays null. Each input row produces one
output row, regardless of its id and other columns, and duplicate rows all count towards the frequencies. Texts are never
truncated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionlake.execution import repartition_by_keys
from lesionlake.llm.corpus import (
    document_key,
    join_by_document_key,
    unique_column_name,
    text_or_empty,
)
from lesionlake.llm.spans import (
    TERM_PATTERN,
    RegexDetector,
    find_spans,
    let,
    replace_spans,
    prefix_scan,
    span,
    extract_terms,
)
from lesionlake.operators.joins import lookup_join
from lesionlake.workspace import materialize

REDACTION_MARKER = "[REDACTED]"

# Estimated size of one span in a broadcast table.
_SPAN_BYTES = 96

# Replaces each entity during term extraction.
_ENTITY_PLACEHOLDER = "\N{OBJECT REPLACEMENT CHARACTER}"
# Initials and abbreviated titles, whose trailing full stop does not end a sentence.
_HONORIFIC_PATTERN = r"\p{Lu}|Dr|Prof|Mr|Mrs|Ms|Mme|Mlle|Sr|Sra|Hr|Fr"
_SEPARATOR_PATTERN = rf"[^\p{{L}}\p{{M}}\p{{N}}.:!?\n{_ENTITY_PLACEHOLDER}]*+"
# Matches the first word of an ordinary sentence, i.e. one that continues in lower case and contains no entity.
_SENTENCE_START_PATTERN = (
    rf"(?:\A|[!?\n]|\.(?<!\b(?:{_HONORIFIC_PATTERN})\.)){_SEPARATOR_PATTERN}[\p{{L}}\p{{M}}]++"
    rf"(?={_SEPARATOR_PATTERN}[.!?\p{{Ll}}])(?![^.!?\n{_ENTITY_PLACEHOLDER}]*+{_ENTITY_PLACEHOLDER})"
)
_NAME_CANDIDATE_PATTERN = rf"{_SENTENCE_START_PATTERN}|(?=[\p{{Lu}}\p{{Lt}}]|[\p{{L}}\p{{M}}]*+\p{{N}})({TERM_PATTERN})|{TERM_PATTERN}"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect which text matches. They keep matching time linear and
# prevent stack overflows on long runs of characters.
PII_DETECTORS = (
    RegexDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    RegexDetector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    RegexDetector("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    RegexDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configures which entities are protected and how much the remaining text may disclose about them."""

    detectors: Sequence[RegexDetector] = PII_DETECTORS
    max_disclosure: float = 0.9
    stem_chars: int = 3  # Length of the prefix kept when a term is generalised.
    # Smoothing pseudo-counts, in documents, for name-like terms and for ordinary words.
    name_smoothing: float = 0.25
    word_smoothing: float = 1.0


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, ordered by detector and then by start, with `term` spans last.

    The `value` of a span is its replacement text, so the result itself contains no personal data.
    """
    doc_spans = lookup_join(
        docs.select(document_key()),
        F.col("key"),
        _detect_pii_spans(docs, policy),
        "key",
    )
    return doc_spans.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace entities in `docs` with their kind, such as `[EMAIL]`, and generalise or redact revealing terms."""
    spans_col = unique_column_name(docs, "spans")
    pii_spans = _detect_pii_spans(docs, policy).withColumnRenamed("spans", spans_col)
    joined = join_by_document_key(
        docs, pii_spans, "left", _SPAN_BYTES * F.size(spans_col)
    )
    return joined.withColumn(
        "text", replace_spans(F.col("text").cast("string"), F.col(spans_col))
    ).drop(spans_col)


def _detect_pii_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return `key` and `spans` for documents that contain an entity. Their texts are deduplicated before term analysis."""
    # Explode an array that is null when nothing matches, because a filter would scan each text twice.
    matches = let(
        find_spans(text_or_empty(), policy.detectors),
        lambda spans: F.when(F.size(spans) > 0, F.array(spans)),
    )
    pii_docs = materialize(
        docs.select(
            document_key(), F.explode(matches).alias("entities"), text_or_empty()
        )
    )
    first_values = [F.first(column).alias(column) for column in ("text", "entities")]
    text_id = F.col("key.fingerprint").alias("text_id")
    texts = materialize(
        pii_docs.groupBy(text_id).agg(F.count("*").alias("n_copies"), *first_values)
    )

    term_spans = _find_term_spans(
        texts, materialize(_find_revealing_forms(docs, texts, policy)), policy
    )
    masks = F.transform(
        "entities",
        lambda entity: entity.withField(
            "value", F.format_string("[%s]", F.upper(entity["kind"]))
        ),
    )
    doc_masks = pii_docs.select("key", masks.alias("masks")).distinct()
    spans = F.concat("masks", F.coalesce("terms", F.array())).alias("spans")
    return lookup_join(
        doc_masks, F.col("key.fingerprint"), term_spans, "text_id"
    ).select("key", spans)


def _find_term_spans(
    texts: DataFrame, revealing_forms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the spans of the revealing `terms` for each `text_id`, with their replacement text."""
    stems = revealing_forms.selectExpr(
        "text_id", "form AS stem", "true AS stem_reveals"
    )
    should_redact = F.isnotnull("stem_reveals") | (
        F.length("form") <= policy.stem_chars
    )
    replacements = (
        revealing_forms.withColumn("stem", _generalise_term(F.col("form"), policy))
        .join(stems, ["text_id", "stem"], "left")
        .select(
            "text_id",
            "form",
            F.when(should_redact, REDACTION_MARKER)
            .otherwise(F.col("stem"))
            .alias("remedy"),
        )
    )
    terms = F.inline(
        _exclude_contained_spans(
            RegexDetector("term", TERM_PATTERN).find(F.col("text")), F.col("entities")
        )
    )
    occurrences = (
        texts.join(revealing_forms, "text_id", "left_semi")
        .select("text_id", terms)
        .withColumn("form", F.lower("value"))
    )
    replacement_span = span(*map(F.col, ("start", "end", "kind", "remedy")))
    by_text = occurrences.join(replacements, ["text_id", "form"]).groupBy("text_id")
    return by_text.agg(F.sort_array(F.collect_list(replacement_span)).alias("terms"))


def _exclude_contained_spans(terms: Column, entities: Column) -> Column:
    """Drop term spans contained in an entity span. A name inside an address is already masked with the address."""

    def tag_spans(spans: Column, is_term: bool) -> Column:
        tag = F.lit(is_term).alias("is_term")
        return F.transform(
            spans, lambda x: F.struct(x["start"].alias("start"), tag, x.alias("span"))
        )

    def filter_uncovered_terms(sorted_spans: Column) -> Column:
        entity_ends = F.transform(
            sorted_spans, lambda x: F.when(x["is_term"], 0).otherwise(x["span"]["end"])
        )
        return let(
            prefix_scan(entity_ends, F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda x, i: x["is_term"] & (x["span"]["end"] > max_ends[i]),
            ),
        )

    return let(
        F.sort_array(F.concat(tag_spans(entities, False), tag_spans(terms, True))),
        filter_uncovered_terms,
    )["span"]


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_chars), F.lit("*"))


def _generalise_terms(terms: Column, policy: RedactionPolicy) -> Column:
    return F.array_distinct(
        F.transform(terms, lambda term: _generalise_term(term, policy))
    )


def _uses(docs: DataFrame, texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per text and `form` (a term or generalised term), with the form's document frequency `n_form`.

    `like_name` is true if the form looks like a name in the text. `before` and `after` are the lexicographically smallest
    of its preceding and following terms. A generalised term always counts as a name, since it is only looked up once
    the original term is known to be revealing.
    """

    def make_occurrence(
        form: Column,
        like_name: bool,
        before: Column | None = None,
        after: Column | None = None,
    ) -> Column:
        fields = {
            "form": form,
            "like_name": like_name,
            "before": before,
            "after": after,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def build_occurrences(terms: Column) -> Column:
        def with_context(term: Column, index: Column) -> Column:
            return make_occurrence(
                term,
                False,
                *[
                    F.coalesce(F.get(terms, index + offset), F.lit(""))
                    for offset in (-1, 1)
                ],
            )

        name_candidates = F.concat(
            F.regexp_extract_all("prose", F.lit(_NAME_CANDIDATE_PATTERN)),
            F.col("entities.value"),
        )
        names = extract_terms(F.array_join(name_candidates, " "))
        name_forms = let(
            names,
            lambda name_terms: F.concat(
                name_terms, _generalise_terms(F.concat(terms, name_terms), policy)
            ),
        )
        return F.concat(
            F.transform(terms, with_context),
            F.transform(name_forms, lambda form: make_occurrence(form, True)),
        )

    placeholders = F.transform(
        "entities", lambda entity: entity.withField("value", F.lit(_ENTITY_PLACEHOLDER))
    )
    metadata_cols = texts.drop("text", "entities").columns
    text_forms = (
        texts.withColumn("prose", replace_spans(F.col("text"), placeholders))
        .select(
            *metadata_cols,
            F.inline(let(extract_terms(F.col("prose")), build_occurrences)),
        )
        .groupBy(*metadata_cols, "form")
        .agg(
            F.max("like_name").alias("like_name"),
            *[F.min(side).alias(side) for side in ("before", "after")],
        )
    )
    forms = let(
        F.array_distinct(extract_terms(text_or_empty())),
        lambda terms: F.concat(terms, _generalise_terms(terms, policy)),
    )
    by_form = docs.select(F.explode(forms).alias("form")).groupBy(
        F.xxhash64("form").alias("hashed")
    )
    return lookup_join(
        text_forms,
        F.xxhash64("form"),
        by_form.agg(F.count("*").alias("n_form")),
        "hashed",
    )


def _build_entity_groups(texts: DataFrame) -> DataFrame:
    """Return one row per text and entity group (`circle`), with its `longest` text and document frequency `n_entity`.

    Entities that occur in exactly the same texts form one group, since any term has the same disclosure for all of them.
    """

    def hash_entity(entity: Column) -> Column:
        return F.xxhash64(
            entity["kind"], F.translate(F.lower(entity["value"]), " ()-", "")
        )

    entity_hash = F.explode(
        F.array_distinct(F.transform("entities", hash_entity))
    ).alias("entity")
    text_entities = texts.withColumn("size", F.octet_length("text")).select(
        "text_id", "n_copies", "size", entity_hash
    )
    entity_groups = text_entities.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("text_id")).alias("circle"),
        F.sum("n_copies").alias("n_entity"),
        F.max(F.struct("size", "text_id"))["text_id"].alias("longest"),
    )
    text_groups = lookup_join(text_entities, F.col("entity"), entity_groups, "entity")
    return text_groups.select("text_id", "circle", "n_entity", "longest").distinct()


def _find_revealing_forms(
    docs: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each (`text_id`, `form`) pair where the form discloses one of the text's entities.

    This is equivalent to scoring all entity-form pairs, but avoids the cross product on entity-heavy texts such as
    directory pages. Evidence from a single text is strongest for its rarest entity, so only that one is scored. A pair
    shared by several texts must occur in one other than the entity's longest, so candidates are generated from the
    other texts and only looked up in the longest.
    """
    n_documents = max(1, docs.count())
    smoothings = (policy.name_smoothing, policy.word_smoothing)
    prior = F.col("n_entity") / n_documents

    def exceeds_threshold(n_cooccurrences: Column, smoothing: float) -> Column:
        posterior = (n_cooccurrences + smoothing * prior) / (
            F.col("n_form") + smoothing
        )
        return (
            F.try_divide(F.log(posterior / prior), -F.log(prior))
            > policy.max_disclosure
        )

    # A pair's co-occurrence count cannot exceed the document frequency of either member. This upper bound prunes
    # common words, first across all entities of a text and then per pair.
    text_groups = materialize(_build_entity_groups(texts))
    freq_bounds = text_groups.groupBy("text_id").agg(
        F.min("n_entity").alias("rarest"), F.max("n_entity").alias("commonest")
    )
    max_posterior = (F.least("commonest", "n_form") + max(smoothings)) / (
        F.col("n_form") + max(smoothings)
    )
    posterior_threshold = F.pow(
        F.col("rarest") / n_documents, 1 - policy.max_disclosure
    )
    by_text = repartition_by_keys(texts, "text_id").join(
        freq_bounds, "text_id"
    )  # Avoids a shuffle when grouping terms.
    text_forms = materialize(
        _uses(docs, by_text, policy).filter(max_posterior >= posterior_threshold)
    )
    names = text_forms.filter("like_name").withColumnRenamed("rarest", "n_entity")
    single_text_matches = names.filter(
        exceeds_threshold(F.col("n_copies"), policy.name_smoothing)
    )

    may_disclose = exceeds_threshold(F.least("n_entity", "n_form"), min(smoothings))
    candidates = (
        text_forms.filter("n_form > n_copies")
        .join(text_groups.filter("text_id != longest"), "text_id")
        .filter(may_disclose)
    )
    longest_lookups = candidates.selectExpr(
        "longest AS text_id", "form", "circle", "n_entity", "longest"
    ).distinct()
    cooccurrences = materialize(
        candidates.unionByName(longest_lookups.join(text_forms, ["text_id", "form"]))
    )
    pair_key = F.struct("circle", "form")
    pair_stats = cooccurrences.groupBy(pair_key.alias("pair")).agg(
        F.sum("n_copies").alias("n_together"),
        F.max("like_name").alias("is_name"),
        F.expr("min(before) != max(before) AND min(after) != max(after) AS recurs"),
    )
    is_revealing_name = F.col("is_name") & exceeds_threshold(
        F.col("n_together"), policy.name_smoothing
    )
    is_revealing_word = F.col("recurs") & exceeds_threshold(
        F.col("n_together"), policy.word_smoothing
    )
    multi_text_matches = lookup_join(
        cooccurrences, pair_key, pair_stats, "pair"
    ).filter(is_revealing_name | is_revealing_word)
    return (
        single_text_matches.select("text_id", "form")
        .union(multi_text_matches.select("text_id", "form"))
        .distinct()
    )
