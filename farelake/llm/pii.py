"""PII detection by bootstrapped contextual extraction, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and international phone numbers are detected by format
and used as seeds. The context words next to an identifier are its *patterns*. Patterns and
identifiers form a bipartite graph, which is scored iteratively (Agichtein and Gravano, 2000):

* a pattern's confidence is the fraction of its identifiers that are known PII;
* a high-confidence pattern labels its other identifiers as PII throughout the corpus.

For example, "call me on" is learned from international numbers and then matches local numbers,
whose other contexts yield more patterns. Repeated identifiers count only once. Generic words such
as "the" are excluded as patterns, based on their frequency across the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    xxhash64,
)

from farelake.llm.corpus import document_key, temp_column_name, text_or_empty
from farelake.llm.pii_mentions import (
    normalize_identifier,
    extract_mentions,
    extract_words,
)
from farelake.operators.keyed import join_skewed_lookup
from farelake.sources.scratch import materialize

# Maximum number of hash buckets in the broadcast set used to prefilter phrases before counting.
_PHRASE_SLOTS = 2**20


@dataclass(frozen=True)
class BootstrapSettings:
    """Pattern acceptance thresholds and the maximum number of iterations (``turns``).

    A pattern needs ``min_instances`` distinct identifiers, and at least ``min_specificity`` of its
    occurrences must be next to an identifier. ``doubt`` is a smoothing term that lowers confidence
    as if the pattern had that many additional non-PII identifiers.
    """

    min_instances: int = 3
    min_specificity: float = 0.05
    min_confidence: float = 0.6
    doubt: float = 2.0
    turns: int = 5


@dataclass(frozen=True)
class PersonalData:
    """PII detection results.

    ``spans`` has each row's ``doc_id``, ``document`` and ``spans``, sorted by start and kind. A
    span has ``start`` and ``end`` in code points, ``kind``, ``confidence``, and ``by_form``, which
    is false for bootstrapped spans. ``patterns`` has the ``side``, ``phrase``, ``kind`` and
    ``confidence`` of each accepted pattern.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> PersonalData:
    """Detect PII in each document's full text. Optional extra ``seeds`` have ``kind`` and ``value``.

    A null or empty text has no spans. Format-based spans are always kept, even when different kinds
    overlap. Bootstrapped spans never overlap another span. Ties between kinds resolve to the last
    in alphabetical order.
    """
    if settings.turns < 1:
        raise ValueError("the bootstrap needs at least one turn")
    doc_mentions = materialize(
        documents.select(document_key(), text_or_empty()).select(
            "document",
            monotonically_increasing_id().alias("row"),
            extract_mentions(col("text")).alias("mentions"),
        ),
        "mentions",
    ).frame
    mentions = doc_mentions.select("row", inline("mentions"))
    seed_instances = mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(normalize_identifier(col("value")), "kind")
        )
    labeled, patterns = _bootstrap(
        seed_instances.dropna(),
        _build_pattern_graph(mentions, documents, settings),
        settings,
    )

    candidates = mentions.filter(col("kind").isNull()).select(
        "row", "start", "end", "instance"
    )
    bootstrapped_spans = (
        join_skewed_lookup(candidates, labeled, "instance", salt="row")
        .dropna(subset="kind")
        .groupBy("row")
        .agg(collect_list(struct("start", "end", "kind", "confidence")).alias("added"))
    )
    spans = doc_mentions.join(bootstrapped_spans, "row", "left").select(
        "document.doc_id", "document", _combine_spans().alias("spans")
    )
    return PersonalData(spans, patterns.select("pattern.*", "kind", "confidence"))


def redact(documents: DataFrame, detections: PersonalData) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are redacted together, with one placeholder each. Texts without spans are
    unchanged.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    pii_docs = detections.spans.filter(size("spans") > 0).dropDuplicates(["document"])
    pii_docs = pii_docs.select(
        col("document").alias(key_col), col("spans").alias(spans_col)
    )
    text = col("text")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
        return struct(
            concat(acc["text"], preceding_text, placeholder).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    redacted = aggregate(
        spans_col,
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )
    joined = documents.join(pii_docs, document_key() == col(key_col), "left")
    return joined.withColumn("text", coalesce(redacted, text)).drop(key_col, spans_col)


def _build_pattern_graph(
    mentions: DataFrame, documents: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Build ``pattern``-``instance`` edges for patterns with enough support and specificity.

    ``instances`` holds the pattern's distinct instance count.
    """
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance")
        .groupBy("pattern", "instance")
        .count(),
        "contexts",
    ).frame
    frequent_patterns = materialize(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"), F.sum("count").alias("mentions"))
        .filter(col("instances") >= settings.min_instances)
        .withColumn("phrase", col("pattern.phrase")),
        "patterns",
    ).frame
    pattern_stats = (
        frequent_patterns.join(_count_phrases(documents, frequent_patterns), "phrase")
        .withColumn(
            "is_specific", col("mentions") >= col("count") * settings.min_specificity
        )
        .select("pattern", "instances", "is_specific")
    )
    graph = join_skewed_lookup(
        edges, pattern_stats, "pattern", salt="instance", uses="instances"
    )
    return materialize(
        graph.filter("is_specific").drop("count", "is_specific"), "graph"
    ).frame


def _count_phrases(documents: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the target unigrams and bigrams. Hash collisions may add other phrases to the result."""
    bucket = pmod(xxhash64("phrase"), lit(_PHRASE_SLOTS)).alias("slot")
    words = documents.select(extract_words(text_or_empty()).alias("word"))
    bigrams = words.withColumn("next", F.slice("word", 2, size("word"))).select(
        inline_outer(arrays_zip("word", "next"))
    )
    phrases = bigrams.select(
        explode(array("word", concat("word", lit(" "), "next"))).alias("phrase")
    )
    target_buckets = broadcast(target_phrases.select(bucket).distinct())
    return (
        phrases.select("phrase", bucket)
        .join(target_buckets, "slot", "left_semi")
        .groupBy("phrase")
        .count()
    )


def _bootstrap(
    seeds: DataFrame, graph: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the labeled instances and accepted patterns, each with ``kind`` and ``confidence``."""

    def select_best_labels(instances: DataFrame) -> DataFrame:
        best = F.max(struct("confidence", "kind")).alias("best")
        return instances.groupBy("instance").agg(best).select("instance", "best.*")

    labeled = materialize(
        select_best_labels(seeds.withColumn("confidence", lit(1.0))), "seeds"
    )
    for _ in range(settings.turns):
        votes = (
            graph.join(labeled.frame, "instance").groupBy(
                "pattern", "instances", "kind"
            )
            # Sum as decimals so the result does not depend on aggregation order.
            .agg(F.sum(col("confidence").cast("decimal(10, 9)")).alias("votes"))
        )
        confidence = F.sum("votes").cast("double") / (col("instances") + settings.doubt)
        patterns = (
            votes.groupBy("pattern", "instances")
            .agg(
                confidence.alias("confidence"),
                F.max(struct("votes", "kind"))["kind"].alias("kind"),
            )
            .filter(col("confidence") >= settings.min_confidence)
        )
        edges = graph.drop("instances")
        propagated = join_skewed_lookup(
            edges, patterns, "pattern", salt="instance", uses="instances"
        ).dropna()
        combined = labeled.frame.unionByName(propagated.select(*labeled.frame.columns))
        previous_count = labeled.rows
        labeled = materialize(select_best_labels(combined), "instances")
        if labeled.rows == previous_count:
            break
    return labeled.frame, patterns


def _combine_spans() -> Column:
    """Merge format-based ``mentions`` and bootstrapped ``added`` spans into one sorted array."""

    def build_span(
        mention: Column, order: Column, confidence: Column, by_form: bool
    ) -> Column:
        return struct(
            mention["start"].alias("start"),
            order.alias("order"),
            mention["end"].alias("end"),
            mention["kind"].alias("kind"),
            confidence.alias("confidence"),
            lit(by_form).alias("by_form"),
        )

    format_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: build_span(mention, mention["order"], lit(1.0), True),
    )
    bootstrapped_spans = transform(
        "added", lambda span: build_span(span, lit(0), span["confidence"], False)
    )
    sorted_spans = sort_array(
        concat(format_spans, coalesce(bootstrapped_spans, array()))
    )
    return transform(sorted_spans, lambda span: span.dropFields("order"))
