"""Redact personal data, and the terms that could re-identify it, using only DataFrame functions.

Masking an address achieves little if the name next to it occurs nowhere else. Following
C-sanitisation (Sanchez and Batet, 2016), a term's disclosure of an entity is their pointwise
mutual information, normalised by the entity's information content:

    disclosure = log(P(entity, term) / (P(entity) P(term))) / -log P(entity)

It is 0 for a term that is independent of the entity and 1 for one that occurs only in its documents.
Probabilities are document frequencies over the whole corpus. Every rare word co-occurs with the entities in its text,
so the joint probability is smoothed by absolute discounting: only repeated co-occurrences count as evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    repeat,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from cohortlens.llm.columns import document_key, let, private_name, text_or_empty
from cohortlens.llm.entities import DEFAULT_ENTITY_TYPES, EntityType, find_mentions
from cohortlens.llm.hot_keys import salted_join
from cohortlens.llm.spans import find_spans, replace_spans
from cohortlens.llm.staging import Stage, staging_area, materialise

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARACTERS}]+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entity types to protect, and the disclosure thresholds at which a term is generalised or removed.

    A term and an entity co-occur in any document that contains both, at any distance. ``discount`` of the distinct
    texts in which they co-occur are attributed to chance, and pairs in fewer than ``min_texts`` are ignored. A discount
    of 0 also redacts a name that occurs only once, at the cost of redacting every other word that does.
    """

    kinds: Sequence[EntityType] = DEFAULT_ENTITY_TYPES
    generalise_from: float = 0.8
    remove_from: float = 0.95
    discount: float = 1.0
    min_texts: int = 1

    @property
    def needed_texts(self) -> int:
        """The minimum number of distinct texts required to establish any disclosure."""
        return max(self.min_texts, int(self.discount) + 1)


def _mask_mentions(text: Column, mentions: Column) -> Column:
    """Replace mentions with spaces, which excludes them from term extraction and preserves offsets."""
    return replace_spans(text, mentions, lambda _, width: repeat(lit(" "), width))


def _group_entities(
    entity_docs: DataFrame, n_documents: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``document`` with its entity groups, keyed by ``circle``: a hash of the texts mentioning the entity.

    Entities in a group have the same counts, so a long list of addresses is paired with its terms only once.
    A term in more than ``max_n_term`` documents cannot reveal them, even if it is in all ``n_entity`` of their documents.
    """
    doc_entities = entity_docs.select("document", explode("entities").alias("entity"))
    entity_stats = (
        doc_entities.groupBy("entity", col("document.text_hash").alias("text_hash"))
        .count()
        .groupBy("entity")
        .agg(
            bit_xor("text_hash").alias("circle"),
            F.sum("count").alias("n_entity"),
            count("*").alias("n_texts"),
        )
        .filter(
            (col("n_texts") >= policy.needed_texts) & (col("n_entity") < n_documents)
        )
    )
    max_n_term = ceil(
        col("n_entity")
        * F.pow(n_documents / col("n_entity"), 1.0 - policy.generalise_from)
    )
    return (
        salted_join(doc_entities, entity_stats, "entity", salt="document")
        .select("document", "circle", "n_entity", max_n_term.alias("max_n_term"))
        .distinct()
    )


def _find_rare_terms(
    entity_docs: DataFrame,
    entity_groups: DataFrame,
    term_counts: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each ``document`` with the terms whose document frequency is in the range that could reveal its entities."""
    frequency_limits = entity_groups.groupBy("document").agg(
        F.max("max_n_term").alias("max_n_term")
    )
    terms = entity_docs.join(frequency_limits, "document").select(
        "document", "max_n_term", explode("terms").alias("term")
    )
    with_counts = salted_join(terms, term_counts, "term", salt="document")
    return with_counts.filter(
        col("n_term").between(policy.needed_texts, col("max_n_term"))
    ).drop("max_n_term")


def _with_hub_documents(entity_groups: DataFrame) -> DataFrame:
    """Add each entity group's ``hub``: the hash of whichever of its texts contains the most entity groups."""
    with_group_counts = entity_groups.withColumn(
        "load", expr("count(*) OVER (PARTITION BY document)")
    )
    hubs = with_group_counts.groupBy("circle").agg(
        F.max(struct("load", "document.text_hash"))["text_hash"].alias("hub")
    )
    return salted_join(entity_groups, hubs, "circle", salt="document")


def _find_candidate_pairs(
    rare: DataFrame, entity_groups: DataFrame, policy: DisclosurePolicy, stage: Stage
) -> DataFrame:
    """Return each ``pairing`` of an entity group with a term in the same ``document`` that could reveal it.

    A directory page would cross join all its names and addresses. When at least two texts are required, a group's other
    texts contain every relevant term, so its hub is only probed for those. The remaining join is salted by term.
    """
    entity_groups = (
        _with_hub_documents(entity_groups)
        if policy.needed_texts > 1
        else entity_groups.withColumn("hub", lit(None).cast("long"))
    )
    groups_agg = collect_list(struct("circle", "hub", "n_entity", "max_n_term")).alias(
        "circles"
    )
    groups_by_document = (
        entity_groups.filter("NOT hub <=> document.text_hash")
        .groupBy("document")
        .agg(groups_agg)
    )
    non_hub_pairs = salted_join(
        rare, groups_by_document, "document", salt="term"
    ).select(*rare.columns, inline("circles"))
    non_hub_pairs = stage(
        non_hub_pairs.filter("n_term <= max_n_term").drop("max_n_term")
    )
    hub_lookups = non_hub_pairs.select("hub", "term", "circle", "n_entity").distinct()
    hub_pairs = rare.withColumn("hub", col("document.text_hash")).join(
        hub_lookups, ["hub", "term"]
    )
    pairing = struct("circle", "term").alias("pairing")
    return non_hub_pairs.unionByName(stage(hub_pairs)).select(
        "document", pairing, "n_entity", "n_term"
    )


def _disclosures(
    pairings: DataFrame, n_documents: int, policy: DisclosurePolicy
) -> DataFrame:
    """Compute the ``disclosure`` of each ``pairing`` that occurs in enough distinct texts."""
    counts = (
        pairings.groupBy("pairing", "n_entity", "n_term")
        .agg(
            count("*").alias("n_together"),
            count_distinct("document.text_hash").alias("n_texts"),
        )
        .filter(col("n_texts") >= policy.needed_texts)
    )
    information_content = log(n_documents / col("n_entity"))
    discounted_count = col("n_together") * (1 - policy.discount / col("n_texts"))
    mutual_information = information_content + log(discounted_count / col("n_term"))
    return counts.select(
        "pairing",
        try_divide(mutual_information, information_content).alias("disclosure"),
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``document`` key and lowercase ``term`` whose ``disclosure`` of an entity in that document is too high.

    An entity mentioned in every document has zero information content, so no term discloses it.
    """
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    mentions = find_mentions(col("text"), policy.kinds)

    def extract_terms(doc_mentions: Column) -> Column:
        return array_distinct(
            regexp_extract_all(
                lower(_mask_mentions(col("text"), doc_mentions)), lit(_TERM), 0
            )
        )

    def extract_entities_and_terms(doc_mentions: Column) -> Column:
        contents = struct(
            array_distinct(doc_mentions["entity"]).alias("entities"),
            extract_terms(doc_mentions).alias("terms"),
        )
        return when(size(doc_mentions) > 0, array(contents))

    n_documents = texts.count()
    all_terms = texts.select(explode(let(mentions, extract_terms)).alias("term"))
    term_counts = all_terms.groupBy("term").agg(count("*").alias("n_term"))
    with staging_area(docs.sparkSession) as stage:
        entity_docs = stage(
            texts.select("document", inline(let(mentions, extract_entities_and_terms)))
        )
        entity_groups = stage(_group_entities(entity_docs, n_documents, policy))
        pairings = _find_candidate_pairs(
            stage(_find_rare_terms(entity_docs, entity_groups, term_counts, policy)),
            entity_groups,
            policy,
            stage,
        )
        revealing_pairs = _disclosures(pairings, n_documents, policy).filter(
            col("disclosure") >= policy.generalise_from
        )
        return materialise(
            salted_join(pairings, revealing_pairs, "pairing", salt="document")
            .groupBy("document", col("pairing.term").alias("term"))
            .agg(F.max("disclosure").alias("disclosure"))
        )


def _span_struct(kind: Column, span: Column, replacement: Column) -> Column:
    return struct(
        kind.alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        replacement.alias("replacement"),
    )


def _generalise_term(term: Column) -> Column:
    return (
        when(term.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(term.rlike(r"\p{N}"), "[CODE]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _redaction_spans(
    text: Column, mentions: Column, disclosures: Column, policy: DisclosurePolicy
) -> Column:
    """Return the mention spans, followed by a span for every occurrence of a term in the ``disclosures`` map."""

    def to_mention_span(mention: Column) -> Column:
        return _span_struct(
            mention["kind"], mention, concat(lit("["), upper(mention["kind"]), lit("]"))
        )

    def to_term_span(term: Column) -> Column:
        disclosure = try_element_at(disclosures, lower(term["value"]))
        replacement = when(disclosure >= policy.remove_from, "").otherwise(
            _generalise_term(term["value"])
        )
        return when(
            disclosure.isNotNull(), _span_struct(lit("term"), term, replacement)
        )

    search_text = when(
        disclosures.isNotNull(), _mask_mentions(text, mentions)
    ).otherwise("")
    terms = let(search_text, lambda masked: find_spans(masked, _TERM))
    return concat(
        transform(mentions, to_mention_span),
        array_compact(transform(terms, to_term_span)),
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the protected entities in ``text`` and the terms that reveal them, and list the changes in ``spans``.

    A span has a ``kind``, ``start`` and ``end`` offsets in the original text, and a ``replacement``. Entity spans come
    first, ordered by kind and start, and are replaced by their kind. Spans of kind ``term`` follow: a revealing
    term is generalised to its class or removed, throughout each document that mentions the entity.

    Documents with no entity mentions, including null and empty ones, are unchanged and have no spans.
    Identical texts get identical results. Duplicate rows all count towards the probabilities, but as one distinct text.
    Texts are searched in full, without truncation, and empty input produces an empty result.
    """
    key_col = private_name("document")
    disclosures_col = private_name("disclosures")
    mentions_col = private_name("mentions")
    disclosure_map = map_from_entries(collect_list(struct("term", "disclosure")))
    disclosures_by_document = (
        find_revealing_terms(docs, policy)
        .groupBy(col("document").alias(key_col))
        .agg(disclosure_map.alias(disclosures_col))
    )

    # Texts that cannot contain an entity bypass the join, which is the only step that shuffles text.
    may_contain_entity = text_or_empty().rlike(
        "|".join(f"(?:{kind.hint})" for kind in policy.kinds)
    )
    sanitised = (
        docs.filter(may_contain_entity)
        .withColumn(key_col, document_key())
        .join(disclosures_by_document, key_col, "left")
        .withColumn(mentions_col, find_mentions(text_or_empty(), policy.kinds))
        .withColumn(
            "spans",
            _redaction_spans(
                text_or_empty(), col(mentions_col), col(disclosures_col), policy
            ),
        )
        .withColumn(
            "text",
            replace_spans(
                col("text"), col("spans"), lambda span, _: span["replacement"]
            ),
        )
        .drop(key_col, disclosures_col, mentions_col)
    )
    empty_spans = array().cast(sanitised.schema["spans"].dataType)
    return sanitised.union(
        docs.filter(~may_contain_entity).withColumn("spans", empty_spans)
    )
